"""Documents whose sets of word shingles are nearly equal, by a prefix-filtered similarity join.

All shingles stand in one global order: rare ones by roughly how many documents
have them, so that a document's own ones come first, then frequent ones by how
often they occur.  Two sets with a Jaccard similarity of
the threshold must share shingles among the first few of each.  Rare shingles
of that prefix are indexed singly.  Frequent ones are indexed as pairs, for
which the prefix is one longer: of what two such sets share there, at least
two are frequent or one is rare.  Sets that share an index entry are compared by size,
place in the prefix and a parity bitmap, which rule out only pairs below the
threshold, and then exactly.

Of entries that very many sets share, only neighbours are compared at first;
then all sets that these links have not connected, by pairs of blocks.

Documents with equal sets are one node throughout.  Since only connected
groups are wanted, a task does not compare nodes that it has already
connected, and passes on groups rather than pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.llm.ragged import groups_of
from campuslake.llm.shingles import mix, shingles
from campuslake.llm.stores import new_folder, read_part, write_blocks, write_file
from campuslake.operators.graph import bipartite_components

#: Shingles in more than this share of the documents counted together, and in so many of them, may be frequent.
FREQUENT_SHARE, FREQUENT_LEAST = 0.002, 8
#: Documents whose shingles are counted together: as few as the share allows, since a task holds all their sets.
COUNTED = 4_000
#: Counters that rare shingles share to be put in order, and how many of them are added up together.
COUNTERS, BLOCK = 1 << 24, 1 << 18
#: Sets of more shingles have no pairs in the index.
PAIRED = 500
#: Index entries that a task holds before it passes them on.
ENTRIES = 200_000
#: An index entry with more sets is busy: its sets are compared in blocks of so many.
BUSY = 10_000
#: With how many sets next to it each set of a busy entry is compared at first.
NEIGHBOURS = 4
#: How many sets a task keeps at hand to compare them with others, and the most shingles that each of them has.
HELD, HELD_SIZE = 5_000, 2_000
TOKEN = np.dtype("<u8")
#: Up to so many documents to compare, their ids are broadcast rather than shuffling the texts.
BROADCAST_IDS = 1_000_000


def _sets(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    for group in groups_of(batch.column("text")):
        for text in group:
            yield shingles(text, width)


def _node(tokens: np.ndarray) -> int:
    """Number of a set, equal for equal sets."""
    return int(mix(mix(tokens).sum(keepdims=True) + np.uint64(len(tokens))).view(np.int64)[0])


def _bitmap(tokens: np.ndarray) -> bytes:
    """256 bits, each the parity of the tokens that fall on it; sets differ in no fewer tokens than bits."""
    return np.packbits(np.bincount((tokens >> np.uint64(56)).astype(np.int64), minlength=256) & 1).tobytes()


def _nodes(documents: DataFrame, width: int) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), _node(s) if len(s) else None, _bitmap(s)) for s in _sets(batch, width)]
            size, node, bits = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(node, pa.int64()), pa.array(bits, pa.binary())],
                ["doc_id", "size", "node", "bits"],
            )

    return documents.mapInArrow(measure, "doc_id long, size long, node long, bits binary")


def _frequent(documents: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Frequent shingles, ascending, and their place in the order of frequency.

    A shingle in more than the share of all documents exceeds it among some of
    those counted together, so none is missed.  Their number is at most a document's mean number of
    shingles divided by the share, however large the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (rows.slice(first, COUNTED) for rows in batches for first in range(0, len(rows), COUNTED)):
            tokens = np.concatenate([*_sets(batch, width), np.empty(0, np.uint64)])
            tokens.sort()
            more = max(FREQUENT_LEAST, math.ceil(FREQUENT_SHARE * len(batch))) - 1  # so many equal ones follow a frequent shingle's first
            first = tokens[: max(len(tokens) - more, 0)]
            often, times = np.unique(first[first == tokens[more:]], return_counts=True)
            yield pa.RecordBatch.from_pydict({"token": often.view(np.int64), "times": times + more})

    rows = documents.count()
    found = (documents.select("text").mapInArrow(count, "token long, times long").groupBy("token")
             .agg(F.sum("times").alias("times")).where(F.col("times") >= FREQUENT_SHARE * rows).toPandas())
    tokens, times = found["token"].to_numpy(np.int64).view(np.uint64), found["times"].to_numpy(np.int64)
    order = np.argsort(tokens)
    tokens, times = tokens[order], times[order]
    place = np.empty(len(tokens), np.int64)
    place[np.lexsort((tokens, times))] = np.arange(len(tokens))
    return tokens, place


def _counter(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def _levels(documents: DataFrame, width: int) -> np.ndarray:
    """For each counter, a level that rises with the number of times its shingles occur in documents.

    Shingles that share a counter share its level.  That only makes the index
    longer: any order that is the same for all sets finds the same links.
    The result has one byte for each counter, however large the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for tokens in _sets(batch, width):
                np.add.at(times, _counter(tokens), np.uint32(1))
        blocks = [pa.compress(block.tobytes(), "zstd", asbytes=True) for block in times.reshape(-1, BLOCK)]
        yield pa.RecordBatch.from_pydict({"block": np.arange(len(blocks)), "times": blocks})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, times in zip(batch.column("block").to_pylist(), batch.column("times")):
                own = np.frombuffer(pa.decompress(times.as_buffer(), BLOCK * 4, "zstd"), np.uint32)
                sums[block] = sums.get(block, 0) + own.astype(np.int64)
        for block, times in sums.items():
            level = (4 * np.log2(times + 1)).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"block": [block], "level": [level.tobytes()]})

    parts = documents.select("text").mapInArrow(count, "block long, times binary").repartition("block")
    levels = np.zeros((COUNTERS // BLOCK, BLOCK), np.uint8)
    for row in parts.mapInArrow(add, "block long, level binary").collect():
        levels[row.block] = np.frombuffer(row.level, np.uint8)
    return levels.ravel()


def _entries(documents: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Index entries ``(entry, node, size, place)`` of every document's prefix."""
    frequent, order = _frequent(documents, width)
    levels = _levels(documents, width)

    def prefix(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index entries of a set, and their places in the order."""
        size = len(tokens)
        spare = size - -(-size * threshold.numerator // threshold.denominator)  # tokens that a partner may lack
        at = np.minimum(np.searchsorted(frequent, tokens), max(len(frequent) - 1, 0))
        often = frequent[at] == tokens if len(frequent) else np.zeros(size, bool)
        rare = tokens[~often]
        single = rare[np.argsort(levels[_counter(rare)], kind="stable")][: spare + 1]
        entry, place = [single], [np.arange(len(single))]
        if len(single) <= spare:
            left = tokens[often][np.argsort(order[at[often]])][: spare + 2 - len(single)]
            if size <= PAIRED:
                a, b = np.triu_indices(len(left), 1)
                entry.append(mix(left[a] + mix(left[b])))
                place.append(len(single) + a)
            if size * threshold.denominator >= PAIRED * threshold.numerator:  # a partner may have no pairs
                alone = left[: spare + 1 - len(single)]
                entry.append(alone)
                place.append(len(single) + np.arange(len(alone)))
        return np.concatenate(entry), np.concatenate(place)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(out: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
            entry, node, size, place = (np.concatenate(c) for c in zip(*out))
            return pa.RecordBatch.from_pydict({"entry": entry.view(np.int64), "node": node, "size": size, "place": place})

        seen: set[int] = set()
        for batch in batches:
            out, held = [], 0
            for tokens in _sets(batch, width):
                size, node = len(tokens), _node(tokens)
                if not size or node in seen:
                    continue
                seen.add(node)
                entry, place = prefix(tokens)
                out.append((entry, np.full(len(entry), node), np.full(len(entry), size), place))
                held += len(entry)
                if held >= ENTRIES:
                    yield table(out)
                    out, held = [], 0
            if out:
                yield table(out)

    return documents.select("text").mapInArrow(index, "entry long, node long, size long, place long")


def _shared_entries(entries: DataFrame) -> DataFrame:
    """Each of ``entries`` once, without those that only one node has.

    Most entries are of one node.  They are dropped as the sorted rows pass by,
    so an entry of many nodes is never held as a whole.
    """
    names = ["entry", "node", "size", "place"]

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, told = np.empty((len(names), 0), np.int64), False  # the last row, and whether it has been passed on
        for batch in filter(len, batches):
            rows = np.concatenate([last, np.stack([batch.column(name).to_numpy() for name in names])], axis=1)
            rows = rows[:, np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))]
            same = rows[0, 1:] == rows[0, :-1]
            kept = np.append(False, same) | np.append(same, False)
            kept[0] &= not told
            told = bool(kept[-1]) or (told and len(kept) == 1)
            last = rows[:, -1:]
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in rows[:, kept]], names)

    dealt = entries.repartition("entry").sortWithinPartitions("entry", "node")
    return dealt.mapInArrow(shared, "entry long, node long, size long, place long")


def _close(x: dict[str, np.ndarray], i: np.ndarray, y: dict[str, np.ndarray], j: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
    """Of the pairs of rows ``i`` of ``x`` and ``j`` of ``y``, those which size, place and bitmap let reach the threshold."""
    total = x["size"][i] + y["size"][j]
    least = np.ceil(total * ratio / (1 + ratio) - 1e-6)  # tokens that they must share
    ok = np.minimum(x["size"][i] - x["place"][i], y["size"][j] - y["place"][j]) >= least
    i, j, room = i[ok], j[ok], (total - 2 * least)[ok]
    ok = np.bitwise_count(x["bits"][i] ^ y["bits"][j]).sum(axis=1) <= room
    return i[ok], j[ok]


def _columns(rows: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
    columns = {name: rows.column(name).to_numpy() for name in rows.schema.names if name != "bits"}
    return columns | {"bits": np.frombuffer(b"".join(rows.column("bits").to_pylist()), np.uint64).reshape(-1, 4)}


def _by_entry(batches: Iterator[pa.RecordBatch], reach: int | None = None) -> Iterator[dict[str, np.ndarray]]:
    """Rows sorted by entry, all of an entry together; with ``reach`` as they come, each time with so many before them."""
    kept = None
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([kept, rows]) if kept is not None else rows
        entry = rows.column("entry").to_numpy()
        cut = int(np.searchsorted(entry, entry[-1]))  # the last entry may go on
        yield _columns(rows if reach else rows.slice(0, cut))
        kept = rows.slice(max(len(rows) - reach, 0) if reach else cut)
    if kept is not None and not reach:
        yield _columns(kept)


def _steps(entry: np.ndarray, reach: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows with the same entry: each row with the next, then with the one after that, and so on."""
    at, step = np.arange(len(entry)), 0
    while len(at) and step != reach:
        step += 1
        at = at[at + step < len(entry)]
        at = at[entry[at] == entry[at + step]]
        yield at, at + step


def _partnered(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Each ``node`` that shares an entry with another which it may be linked with."""
    ratio = float(threshold)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _by_entry(batches):
            found = np.zeros(len(rows["entry"]), bool)
            for a, b in _steps(rows["entry"]):
                new = ~(found[a] & found[b])
                a, b = _close(rows, a[new], rows, b[new], ratio)
                found[a] = found[b] = True
            yield pa.RecordBatch.from_pydict({"node": np.unique(rows["node"][found])})

    return entries.repartition("entry").sortWithinPartitions("entry").mapInArrow(find, "node long").distinct()


class _Groups:
    """Labels that a task has joined, since it found sets under them whose similarity reaches the threshold.

    Sets are read from their files in ``folder`` and compared at once, unless
    their labels are joined already.  So what a task passes on grows with the
    number of sets, not of similar pairs.
    """

    def __init__(self, folder: str, threshold: Fraction):
        self.parent: dict[int, int] = {}
        self.folder, self.threshold = folder, threshold
        self.held = lru_cache(HELD)(self.read)

    def read(self, file: int, start: int, size: int) -> np.ndarray:
        return np.asarray(read_part(f"{self.folder}/{file}", TOKEN, start, size))

    def root(self, x: int) -> int:
        while (up := self.parent.get(x, x)) != x:
            self.parent[x] = x = self.parent.get(up, up)
        return x

    def roots(self, labels: np.ndarray) -> np.ndarray:
        return np.fromiter(map(self.root, labels.tolist()), np.int64, len(labels)) if self.parent else labels

    def _linked(self, *places: tuple[int, int, int]) -> bool:
        both = np.concatenate([self.held(*place) if place[-1] <= HELD_SIZE else self.read(*place) for place in places])
        both.sort(kind="stable")
        shared = int(np.count_nonzero(both[1:] == both[:-1]))
        return shared * self.threshold.denominator >= self.threshold.numerator * (len(both) - shared)

    def compare(self, x: dict[str, np.ndarray], i: np.ndarray, y: dict[str, np.ndarray], j: np.ndarray) -> None:
        """Join the labels of those of the pairs of rows ``i`` of ``x`` and ``j`` of ``y`` that are linked."""
        a, b = (zip(*(rows[c][at].tolist() for c in ("label", "file", "start", "size"))) for rows, at in ((x, i), (y, j)))
        for (p, *one), (q, *other) in zip(a, b):
            p, q = self.root(p), self.root(q)
            if p != q and self._linked(one, other):
                self.parent[max(p, q)] = self.parent[min(p, q)] = min(p, q)

    def members(self) -> pa.RecordBatch:
        """Each joined label as ``node``, with the smallest of its group as ``hub``."""
        node = np.fromiter(self.parent, np.int64, len(self.parent))
        return pa.RecordBatch.from_pydict({"node": node, "hub": self.roots(node)})


def _links(entries: DataFrame, threshold: Fraction, folder: str) -> DataFrame:
    """Groups ``(node, hub)`` of linked nodes among those that share an entry; of busy entries, among neighbours only.

    Groups of different tasks may overlap.
    """
    ratio = float(threshold)

    def link(batches: Iterator[pa.RecordBatch], reach: int | None = None) -> Iterator[pa.RecordBatch]:
        groups = _Groups(folder, threshold)
        for rows in _by_entry(batches, reach):
            for step, (a, b) in enumerate(_steps(rows["entry"], reach)):
                if step & (step - 1) == 0:  # now and then
                    label = groups.roots(rows["label"])
                new = label[a] != label[b]
                a, b = _close(rows, a[new], rows, b[new], ratio)
                groups.compare(rows, a, rows, b)
        yield groups.members()

    few, busy = entries.where("not busy"), entries.where("busy")
    links = few.repartition("entry").sortWithinPartitions("entry").mapInArrow(link, "node long, hub long")
    if not busy.isEmpty():
        dealt = busy.repartitionByRange("entry", "node").sortWithinPartitions("entry", "node")
        links = links.union(dealt.mapInArrow(lambda batches: link(batches, NEIGHBOURS), "node long, hub long"))
    return links.distinct()


def _busy_links(entries: DataFrame, threshold: Fraction, folder: str, blocks_folder: str) -> DataFrame:
    """What ``_links`` gives for other entries, for busy ones, with labels as nodes.

    Sets stand in blocks by ``label``, and pairs of blocks with one and the
    same label are left out.  ``blocks_folder`` takes the blocks.
    """
    ratio, most, spark = float(threshold), BUSY, entries.sparkSession
    numbers = ["size", "place", "label", "file", "start"]
    row = np.dtype([*((name, "<i8") for name in numbers), ("bits", "<u8", (4,))])

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for columns in map(_columns, filter(len, batches)):
                rows = np.empty(len(columns["entry"]), row)
                for name in row.names:
                    rows[name] = columns[name]
                yield columns["entry"], rows

        uri, blocks = write_blocks(f"{blocks_folder}/blocks", parts(), most)
        if blocks:
            entry, start, n = np.array(blocks).T
            low, high = ([int(read_part(uri, row, int(i), 1)["label"][0]) for i in at] for at in (start, start + n - 1))
            yield pa.RecordBatch.from_pydict({"entry": entry, "uri": [uri] * len(entry), "start": start, "n": n, "low": low, "high": high})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = _Groups(folder, threshold)
        for batch in batches:
            for blocks in batch.to_pylist():
                x, y = (read_part(blocks[f"{to}uri"], row, blocks[f"{to}start"], blocks[f"{to}n"]) for to in ("", "to_"))
                for i in range(0, len(x), 1000):
                    for j in range(0, len(y), 1000):
                        a, b = x[i : i + 1000], y[j : j + 1000]
                        p, q = np.nonzero(groups.roots(a["label"])[:, None] != groups.roots(b["label"]))
                        p, q = _close(a, p, b, q, ratio)
                        groups.compare(a, p, b, q)
        yield groups.members()

    dealt = entries.where("busy").select("entry", *numbers, "bits", "node")
    dealt = dealt.repartitionByRange("entry", "label", "node").drop("node").sortWithinPartitions("entry", "label")
    schema = "entry long, uri string, start long, n long, low long, high long"
    dealt.mapInArrow(save, schema).write.parquet(f"{blocks_folder}/places")
    blocks = spark.read.schema(schema).parquet(f"{blocks_folder}/places")
    others = blocks.select("entry", *(F.col(c).alias(f"to_{c}") for c in blocks.columns[1:]))
    pairs = blocks.join(others, "entry").where("struct(uri, start) <= struct(to_uri, to_start)")
    pairs = pairs.where("low != high or to_low != to_high or low != to_low")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), pairs.count() // 20)
    return pairs.repartition(tasks, "uri", "start", "to_uri", "to_start").mapInArrow(compare, "node long, hub long").distinct()


def _store_sets(documents: DataFrame, width: int, folder: str) -> DataFrame:
    """Write the sets of ``documents`` to files in ``folder`` and tell in which ``file`` each ``node`` starts, and where."""

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, rows = uuid4().int >> 65, []

        def chunks() -> Iterator[bytes]:
            start = 0
            for batch in batches:
                for tokens in filter(len, _sets(batch, width)):
                    rows.append({"node": _node(tokens), "file": file, "start": start})
                    start += len(tokens)
                    yield tokens.tobytes()

        write_file(f"{folder}/{file}", chunks())
        for i in range(0, len(rows), 10_000):
            yield pa.RecordBatch.from_pylist(rows[i : i + 10_000])

    return documents.select("text").mapInArrow(save, "node long, file long, start long").dropDuplicates(["node"])


def near_copies(documents: DataFrame, width: int = 5, threshold: str = "0.8") -> DataFrame:
    """Connected groups of documents whose shingle sets have at least ``threshold`` Jaccard similarity.

    ``documents`` has ``doc_id`` and ``text``.  Returns for every row
    ``doc_id``, ``n_shingles`` (0 without words) and ``component_id``, the
    smallest id that is reachable by links.  A document without words is
    linked with nothing; one without an id gets none from its group if no
    other there has one.
    """
    spark, threshold = documents.sparkSession, Fraction(threshold)
    folder = new_folder(spark, "near-copies")

    def stored(df: DataFrame, name: str) -> DataFrame:
        """Written and read again: computed once, and free to be shuffled anew where a key is hot."""
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    documents = documents.select(F.col("doc_id").cast("long"), "text")
    rows = stored(_nodes(documents, width), "nodes")
    nodes = rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("bits").alias("bits"))
    nodes = stored(nodes, "distinct")

    entries = stored(_shared_entries(_entries(documents, width, threshold)), "entries")
    busy = entries.groupBy("entry").count().where(F.col("count") > BUSY).select("entry", F.lit(True).alias("busy"))
    entries = entries.join(F.broadcast(busy), "entry", "left").withColumn("busy", F.col("busy").isNotNull())
    entries = stored(entries.join(nodes.select("node", "bits"), "node"), "shared")

    wanted = _partnered(entries.where("not busy"), threshold).union(entries.where("busy").select("node"))
    wanted = stored(wanted.distinct().join(nodes, "node").select("node", "doc_id"), "compared")
    ids = wanted.select("doc_id").distinct()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)

    tokens = f"{folder}/tokens"
    sets = stored(_store_sets(documents.join(ids, "doc_id", "left_semi"), width, tokens), "sets")
    entries = entries.join(sets, "node")

    links = stored(_links(entries.withColumn("label", F.col("node")), threshold, tokens), "links")
    labels = bipartite_components(links, "node", "hub")
    if not entries.where("busy").isEmpty():
        labelled = entries.join(labels, "node", "left").withColumn("label", F.coalesce("component", "node"))
        more = stored(_busy_links(labelled, threshold, tokens, f"{folder}/busy"), "busy-links")
        labels = bipartite_components(links.union(more), "node", "hub")

    named = nodes.join(labels, "node").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = labels.join(named, "component").select("node", "component_id")
    copies = nodes.join(named, "node", "left").select("node", F.coalesce("component_id", "doc_id").alias("component_id"))
    copies = stored(copies, "components")
    return rows.join(copies, "node", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents in ``folder`` linked by a similarity of at least 0.9 on three-word shingles."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"), 3, "0.9")
