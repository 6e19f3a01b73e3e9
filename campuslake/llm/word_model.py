"""Hierarchical Pitman-Yor language model of words after words.

Each word has a restaurant for what follows it, and all of these share one
parent over single words, whose own parent is uniform.  The customers of a
restaurant are what followed the word; each table where they sit sends one
customer to the parent.  Gibbs sweeps draw the number of tables of every dish
given the rest of the state, and predictive probabilities are averaged over
the sweeps after the first ones.

Words are numbered by their hashes.  What is known of them (counts and the
state of a sweep) lies in files in the shared folder, one for each range of
hashes, from which tasks look up their own words.  Pairs of words are dealt to
buckets by both words, so a frequent word spreads over all of them, and travel
as sorted, compressed arrays.  The number of ranges and buckets grows with the
training text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.llm.folds import held_out
from campuslake.llm.ragged import groups_of
from campuslake.llm.shingles import mix
from campuslake.llm.stores import new_folder, read_part, write_file

DISCOUNT, STRENGTH = 0.75, 1.0
SWEEPS, KEPT = 3, 2
#: Stands for the end of a text, and so for what comes before its first word; no word has white space.
END = b"\n"
#: Words of a range of hashes, and training tokens of a bucket of pairs, about.
RANGE, BUCKET = 1_000_000, 3_000_000
#: Of each word: customers of its dish in the parent less the discounts, and tables in its own restaurant.
STATE = np.dtype([("mass", "<f4"), ("opened", "<f4")])
#: Of each document in a group of texts.
MEASURES = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64())])


def pack(*arrays: np.ndarray) -> bytes:
    """Compress arrays of one length, with the first bytes of all items together, then the second ones."""
    planes = b"".join(np.ascontiguousarray(a).view(np.uint8).reshape(len(a), a.itemsize).T.tobytes() for a in arrays)
    return len(arrays[0]).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(data: bytes, *dtypes: str) -> list[np.ndarray]:
    """The arrays that ``pack`` compressed."""
    n, sizes = int.from_bytes(data[:8], "little"), [np.dtype(d).itemsize for d in dtypes]
    planes = np.frombuffer(pa.decompress(data[8:], n * sum(sizes), "zstd"), np.uint8)
    ends = np.cumsum(sizes) * n
    return [np.ascontiguousarray(planes[e - s * n : e].reshape(s, n).T).view(d).reshape(n) for e, s, d in zip(ends, sizes, dtypes)]


def add_up(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Distinct keys, ascending, and the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return [keys[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values)]


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words, the end first; all words by place among them, an end around each text; words of each text."""
    words = [[END, *text.encode("utf-8", "surrogatepass").lower().split(), END] for text in texts]
    size = np.fromiter(map(len, words), np.int64, len(words))
    code, distinct = pd.factorize(np.fromiter(chain.from_iterable(words), object, int(size.sum())))
    return pd.util.hash_array(distinct, categorize=False), code, size


@dataclass
class Vocabulary:
    """The training words, numbered by hash: ranges of equal leading ``bits`` in files of their own."""

    bits: int
    ranges: list[dict]
    starts: np.ndarray = field(init=False)

    def __post_init__(self):
        self.starts = np.concatenate([[0], np.cumsum([r["n"] for r in self.ranges])]).astype(np.int64)

    def __len__(self) -> int:
        return int(self.starts[-1])

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word; words not seen in training have the one after the last."""
        order, out = np.argsort(hashes), np.full(len(hashes), len(self), np.int64)
        hashes = hashes[order]
        cuts = np.searchsorted(hashes >> np.uint64(64 - self.bits), np.arange(len(self.ranges) + 1, dtype=np.uint64))
        for own, start, i, j in zip(self.ranges, self.starts, cuts, cuts[1:]):
            if i < j and own["n"]:
                known = read_part(own["words"], np.dtype("<u8"), 0, own["n"])
                at = np.minimum(np.searchsorted(known, hashes[i:j]), own["n"] - 1)
                out[order[i:j]] = np.where(known[at] == hashes[i:j], start + at, len(self))
        return out

    def look_up(self, uris: list[str], dtype: np.dtype, numbers: np.ndarray) -> np.ndarray:
        """Items of a table that has one file for each range; zero for words not seen in training."""
        distinct, back = np.unique(numbers, return_inverse=True)
        out, cuts = np.zeros(len(distinct), dtype), np.searchsorted(distinct, self.starts)
        for uri, own, start, i, j in zip(uris, self.ranges, self.starts, cuts, cuts[1:]):
            if i < j:
                out[i:j] = read_part(uri, dtype, 0, own["n"])[distinct[i:j] - start]
        return out[back]


@dataclass
class Seating:
    """State after a sweep: files of ``STATE``, and customers and tables of the parent in all."""

    files: list[str]
    customers: int
    tables: int
    uniform: float

    @property
    def fresh(self) -> float:
        """Probability that the parent gives to a word it has not met."""
        return (STRENGTH + DISCOUNT * self.tables) / (STRENGTH + self.customers) * self.uniform

    def parts(self, words: Vocabulary, before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weight of new tables in the restaurant of ``before``, and the parent's probability of ``word``."""
        opened = words.look_up(self.files, STATE, before)["opened"].astype(float)
        mass = words.look_up(self.files, STATE, word)["mass"].astype(float)
        return STRENGTH + DISCOUNT * opened, mass / (STRENGTH + self.customers) + self.fresh


def draw_tables(customers: np.ndarray, pull: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables of each dish when its customers sit down one after another; ``pull`` is the weight of a new table.

    With ``s`` customers at ``t`` tables, the next one opens a table with
    probability pull / (pull + s - discount * t).  How many sit down until one
    does is geometric with a beta-distributed chance, so one draw covers them
    all, and the numbers of tables are distributed as if each had been seated.
    """
    tables = np.minimum(customers, 1)
    open_ = np.flatnonzero(customers > 1)
    seated = np.ones(len(open_))
    while len(open_):
        chance = rng.beta(pull[open_], seated - discount * tables[open_])
        # by inversion, as a float: waiting times may exceed any integer
        seated += np.maximum(np.ceil(np.log1p(-rng.random(len(open_))) / np.log1p(-np.clip(chance, 1e-300, 1 - 1e-16))), 1)
        more = seated <= customers[open_]
        open_, seated = open_[more], seated[more]
        tables[open_] += 1
    return tables


def _learn_words(texts: DataFrame, folder: str) -> tuple[Vocabulary, list[str], int]:
    """Vocabulary of the training texts, files with the count of each word, and the number of tokens."""
    spark = texts.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in groups_of(batch.column("text"), 8_000_000):
                hashes, code, size = _words(group)
                times = np.bincount(code, minlength=len(hashes))
                times[0] -= len(size)  # the end before each text is no token
                yield pa.RecordBatch.from_pydict({"word": hashes.view(np.int64), "times": times})

    counted = texts.where("learn").select("text").mapInArrow(count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))
    counted.write.parquet(f"{folder}/words")
    counted = spark.read.schema("word long, times long").parquet(f"{folder}/words")
    total = counted.agg(F.count("*").alias("v"), F.coalesce(F.sum("times"), F.lit(0)).alias("n")).first()
    bits = max(3, (total.v // RANGE).bit_length())

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(batch.column("word").to_numpy(), batch.column("times").to_numpy()) for batch in batches]
        word, times = (np.concatenate([*column, np.empty(0, np.int64)]) for column in (zip(*parts) if parts else ([], [])))
        if len(word):
            word = word.view(np.uint64)
            order, uri = np.argsort(word), f"{folder}/vocabulary/{uuid4().hex}"
            write_file(f"{uri}-words", [word[order].tobytes()])
            write_file(f"{uri}-times", [times[order].tobytes()])
            yield pa.RecordBatch.from_pylist([{"part": int(word[0]) >> (64 - bits), "words": f"{uri}-words", "times": f"{uri}-times", "n": len(word)}])

    dealt = counted.repartitionById(1 << bits, F.shiftrightunsigned("word", 64 - bits).cast("int"))
    saved = {row.part: row.asDict() for row in dealt.mapInArrow(save, "part long, words string, times string, n long").collect()}
    ranges = [saved.get(part, {"words": "", "times": "", "n": 0}) for part in range(1 << bits)]
    return Vocabulary(bits, ranges), [r["times"] for r in ranges], total.n


def _pairs(words: Vocabulary, texts: list[str], buckets: int):
    """Pairs of neighbouring words in ``texts``: their keys, documents and buckets; and numbers, places and sizes of all words."""
    hashes, code, size = _words(texts)
    numbers = words.numbers(hashes)
    word, own = numbers[code].astype(np.uint64), np.repeat(np.arange(len(size)), size)
    follows = np.flatnonzero(own[1:] == own[:-1])
    key = word[follows] * np.uint64(len(words) + 1) + word[follows + 1]
    return key, own[follows], (mix(key) % np.uint64(buckets)).astype(np.int64), numbers, code[follows + 1], size


def _learn_pairs(texts: DataFrame, words: Vocabulary, buckets: int, folder: str) -> DataFrame:
    """Restaurants' dishes: for each ``bucket`` the file, and its size, with sorted keys and customers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in groups_of(batch.column("text"), 8_000_000):
                key, _, bucket, *_ = _pairs(words, group, buckets)
                order = np.argsort(bucket, kind="stable")
                key, cuts = key[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
                for b in np.flatnonzero(cuts[1:] > cuts[:-1]):
                    own, n = np.unique(key[cuts[b] : cuts[b + 1]], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"bucket": pa.array([b], pa.int32()), "pairs": [pack(np.diff(own, prepend=np.uint64(0)), n)]})

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, parts, held, merged = None, [], 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                step, times = unpack(row["pairs"], "<u8", "<i8")
                parts.append((np.cumsum(step, dtype=np.uint64), times))
                bucket, held = row["bucket"], held + len(step)
                if held > 2 * merged + BUCKET:  # seldom enough for the work to stay in proportion
                    parts = [add_up(*map(np.concatenate, zip(*parts)))]
                    held = merged = len(parts[0][0])
        if bucket is not None:
            key, n = add_up(*map(np.concatenate, zip(*parts)))
            uri = f"{folder}/pairs/{uuid4().hex}"
            size = write_file(uri, [pack(np.diff(key, prepend=np.uint64(0)), n)])
            yield pa.RecordBatch.from_pydict({"bucket": pa.array([bucket], pa.int32()), "uri": [uri], "size": [size]})

    counted = texts.where("learn").select("text").mapInArrow(count, "bucket int, pairs binary")
    schema = "bucket int, uri string, size long"
    counted.repartitionById(buckets, F.col("bucket")).mapInArrow(save, schema).write.parquet(f"{folder}/buckets")
    return texts.sparkSession.read.schema(schema).parquet(f"{folder}/buckets")


def _dishes(words: Vocabulary, row: dict) -> tuple[np.ndarray, ...]:
    """Keys, first and second words and customers of a bucket's pairs."""
    step, customers = unpack(read_part(row["uri"], np.dtype("u1"), 0, row["size"]).tobytes(), "<u8", "<i8")
    key = np.cumsum(step, dtype=np.uint64)
    return key, *(part.astype(np.int64) for part in np.divmod(key, np.uint64(len(words) + 1))), customers


def _seat(words: Vocabulary, last: Seating | None, sweep: int, bucket: int, before, word, customers) -> np.ndarray:
    """Tables of a bucket's dishes in a sweep, given the state after the last one; the same whenever a task draws them."""
    tables, many = np.ones(len(customers), np.int64), np.flatnonzero(customers > 1)
    if last and len(many):
        weight, p = last.parts(words, before[many], word[many])
        tables[many] = draw_tables(customers[many], weight * p, DISCOUNT, np.random.default_rng([sweep, bucket]))
    return tables


def _sweep(dishes: DataFrame, words: Vocabulary, last: Seating | None, sweep: int, folder: str) -> Seating:
    """Seat all customers anew given ``last``; at first each dish has one table."""
    uniform, parts = 1 / (len(words) + 1), len(words.ranges)

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _, before, word, customers = _dishes(words, row)
                tables = _seat(words, last, sweep, row["bucket"], before, word, customers)
                for parent, number in enumerate((before, word)):
                    number, sent = add_up(number, tables)
                    cuts = np.searchsorted(number, words.starts)
                    for part in np.flatnonzero(cuts[1:] > cuts[:-1]):
                        i, j = cuts[part], cuts[part + 1]
                        sums = pack(np.diff(number[i:j], prepend=words.starts[part]), sent[i:j])
                        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "parent": [bool(parent)], "sums": [sums]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, part = None, None
        for batch in batches:
            for row in batch.to_pylist():
                part = row["part"]
                sums = np.zeros((2, words.ranges[part]["n"]), np.int64) if sums is None else sums
                step, sent = unpack(row["sums"], "<i8", "<i8")
                sums[int(row["parent"]), np.cumsum(step)] += sent
        if sums is not None:
            opened, customers = sums
            tables = np.minimum(customers, 1)
            if last:
                pull = np.full(len(customers), (STRENGTH + DISCOUNT * last.tables) * uniform)
                tables = draw_tables(customers, pull, DISCOUNT, np.random.default_rng([sweep, part, 1]))
            state = np.empty(len(customers), STATE)
            state["mass"], state["opened"] = customers - DISCOUNT * tables, opened
            uri = f"{folder}/states/{uuid4().hex}"
            write_file(uri, [state.tobytes()])
            yield pa.RecordBatch.from_pylist([{"part": part, "uri": uri, "customers": int(customers.sum()), "tables": int(tables.sum())}])

    sent = dishes.mapInArrow(seat, "part int, parent boolean, sums binary").repartitionById(parts, F.col("part"))
    found = {row.part: row for row in sent.mapInArrow(add, "part long, uri string, customers long, tables long").collect()}
    files = [found[part].uri if part in found else "" for part in range(parts)]
    return Seating(files, sum(r.customers for r in found.values()), sum(r.tables for r in found.values()), uniform)


@dataclass
class Model:
    """What a task needs to give probabilities: the words, files with their counts, and the seatings to average over."""

    words: Vocabulary
    times: list[str]
    #: Each sweep's number, the state before it and the state after it.
    kept: list[tuple[int, Seating, Seating]]

    def probabilities(self, before: np.ndarray, word: np.ndarray, bucket: int = 0, customers: np.ndarray | None = None) -> np.ndarray:
        """Probability of each ``word`` after ``before``; without ``customers`` it was never seen there."""
        total = STRENGTH + self.words.look_up(self.times, np.dtype("<i8"), before)
        out = np.zeros(len(before))
        for sweep, last, after in self.kept:
            weight, p = after.parts(self.words, before, word)
            out += weight * p / total
            if customers is not None:
                out += (customers - DISCOUNT * _seat(self.words, last, sweep, bucket, before, word, customers)) / total
        return out / len(self.kept)


def _score(texts: DataFrame, model: Model, dishes: DataFrame, buckets: int, train: int) -> DataFrame:
    """``MEASURES`` of each row, and its ``score``."""
    words, smooth = model.words, train + len(model.words) + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs of each group of texts by bucket; one bucket also gets what can be measured at once."""
        source = TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for group in groups_of(batch.column("text"), 8_000_000):
                key, own, bucket, numbers, follower, size = _pairs(words, group, buckets)
                times = words.look_up(model.times, np.dtype("<i8"), numbers)
                base = np.log10((times + 1) / smooth)
                measures = pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(at, len(group)), pa.array(size - 1),
                    pa.array(np.bincount(own, times[follower] > 0, len(group)).astype(np.int64)),
                    pa.array(np.bincount(own, base[follower], len(group))),
                ], schema=MEASURES).serialize().to_pybytes()
                order = np.lexsort((key, bucket))
                key, own, cuts = key[order], own[order].astype(np.uint32), np.searchsorted(bucket[order], np.arange(buckets + 1))
                for b in range(buckets):
                    i, j = cuts[b], cuts[b + 1]
                    if i < j or b == source % buckets:
                        yield pa.RecordBatch.from_arrays([
                            pa.array([b], pa.int32()), pa.array([source]), pa.array([pack(np.diff(key[i:j], prepend=np.uint64(0)), own[i:j])]),
                            pa.array([measures if b == source % buckets else None], pa.binary()), pa.array([None], pa.string()), pa.array([None], pa.int64()),
                        ], ["bucket", "source", "pairs", "measures", "uri", "size"])
                at, source = at + len(group), source + 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum of each document's logarithms in a bucket, whose dishes come first."""
        known, chance = np.empty(0, np.uint64), np.empty(0)
        for batch in batches:
            for row in batch.to_pylist():
                if row["uri"]:
                    known, before, word, customers = _dishes(words, row)
                    chance = np.log10(model.probabilities(before, word, row["bucket"], customers))
                    continue
                step, own = unpack(row["pairs"], "<u8", "<u4")
                key, back = np.unique(np.cumsum(step, dtype=np.uint64), return_inverse=True)
                at = np.minimum(np.searchsorted(known, key), max(len(known) - 1, 0))
                met = known[at] == key if len(known) else np.zeros(len(key), bool)
                p = np.empty(len(key))
                p[met] = chance[at[met]]
                p[~met] = np.log10(model.probabilities(*(part.astype(np.int64) for part in np.divmod(key[~met], np.uint64(len(words) + 1)))))
                own, sums = add_up(own, p[back])
                sums = pack(np.diff(own, prepend=np.uint32(0)), sums.astype(np.float32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["source"]]), pa.array([sums]), pa.array([row["measures"]], pa.binary())], ["source", "sums", "measures"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add up the sums of each group of texts, whose measures come first."""
        measures, total = None, None

        def told() -> Iterator[pa.RecordBatch]:
            if measures is not None:
                yield pa.RecordBatch.from_arrays([*measures.columns, pa.array(total)], [*MEASURES.names, "score"])

        for batch in batches:
            for row in batch.to_pylist():
                if row["measures"]:
                    yield from told()
                    measures = pa.ipc.read_record_batch(pa.py_buffer(row["measures"]), MEASURES)
                    total = np.zeros(len(measures))
                step, sums = unpack(row["sums"], "<u4", "<f4")
                total[np.cumsum(step)] += sums
        yield from told()

    dealt = texts.select("doc_id", "text").mapInArrow(deal, "bucket int, source long, pairs binary, measures binary, uri string, size long")
    empty = lambda kind: F.lit(None).cast(kind)
    dealt = dealt.union(dishes.select("bucket", F.lit(-1).cast("long"), empty("binary"), empty("binary"), "uri", "size"))
    dealt = dealt.repartitionById(buckets, F.col("bucket")).sortWithinPartitions("source")
    sums = dealt.mapInArrow(score, "source long, sums binary, measures binary")
    sums = sums.repartition("source").sortWithinPartitions("source", F.col("measures").isNull())
    return sums.mapInArrow(gather, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def word_scores(documents: DataFrame, learn_from: Column) -> DataFrame:
    """Log10 probability of each document under the model and under smoothed single words.

    The model learns from the rows where ``learn_from``, an expression of
    ``doc_id``, holds.  Words are runs of anything but spaces and the controls
    tab to carriage return, A-Z in lower case; an end follows the last one and
    counts as a token.  Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens
    that the training texts have), ``train_tokens``, ``base_score`` and
    ``score`` for every row, repeated ones too; a null text is empty.  Without
    training texts all words are equally unlikely.  The training texts may
    have up to four billion different words.
    """
    folder = new_folder(documents.sparkSession, "word-model")
    texts = documents.select(F.col("doc_id").cast("long"), "text", F.coalesce(learn_from, F.lit(False)).alias("learn"))
    words, times, train = _learn_words(texts, folder)
    buckets = max(8, train // BUCKET + 1)
    dishes = _learn_pairs(texts, words, buckets, folder)
    spread = dishes.repartitionById(buckets, F.col("bucket"))
    states = [_sweep(spread, words, None, 0, folder)]
    for sweep in range(1, SWEEPS + 1):
        states.append(_sweep(spread, words, states[-1], sweep, folder))
    kept = [(sweep, states[sweep - 1], states[sweep]) for sweep in range(SWEEPS - KEPT + 1, SWEEPS + 1)]
    scores = _score(texts, Model(words, times, kept), dishes, buckets, train)
    return scores.select("doc_id", "n_tokens", "n_known", F.lit(train).cast("long").alias("train_tokens"), "base_score", "score")


def document_word_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document of ``folder``, learned from six sevenths of them, with ``held_out``."""
    scores = word_scores(spark.read.parquet(f"{folder}/documents.parquet"), ~held_out("doc_id", 7))
    return scores.select("doc_id", held_out("doc_id", 7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
