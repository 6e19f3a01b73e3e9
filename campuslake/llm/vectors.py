"""Near-duplicate embeddings through an inverted multi-index.

Each half of a vector has a codebook of its own, and a pair of codes is a
cell.  A vector looks for partners cell by cell, nearest first by the summed
distance of both halves, in as many cells as a sample of vectors needs to meet
the target share of all their partners.  Each partner found is verified by its cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.llm.stores import new_folder, read_part, write_blocks
from campuslake.operators.graph import bipartite_components

SAMPLE, CODES, RECALL, LEAST_CELLS = 10_000, 32, 0.995, 8
#: Vectors of a cell are compared in blocks of up to so many bytes.
BLOCK_BYTES = 32_000_000


def _unit(vectors: pa.Array) -> np.ndarray:
    x = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _distances(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    return (x**2).sum(1)[:, None] - 2 * x @ book.T + (book**2).sum(1)


def _codebook(x: np.ndarray, codes: int) -> np.ndarray:
    """Centres by k-means, started from evenly spaced rows."""
    book = np.unique(x, axis=0)
    book = book[np.linspace(0, len(book) - 1, min(codes, len(book))).astype(int)]
    for _ in range(15):
        nearest = _distances(x, book).argmin(1)
        for code in range(len(book)):
            if (nearest == code).any():
                book[code] = x[nearest == code].mean(0)
    return book


def _cells(x: np.ndarray, books: list[np.ndarray], count: int) -> np.ndarray:
    """The nearest ``count`` cells of each vector, nearest first."""
    half = x.shape[1] // 2
    a, b = _distances(x[:, :half], books[0]), _distances(x[:, half:], books[1])
    total = (a[:, :, None] + b[:, None, :]).reshape(len(x), -1)
    return np.argsort(total, axis=1, kind="stable")[:, :count]


def _depth(queries: np.ndarray, books: list[np.ndarray], partners: pa.Table, recall: float) -> int:
    """How many cells, nearest first, hold the target share of the queries' partners.

    ``partners`` has ``n`` partners for each ``query`` at home in a ``cell``.
    Each query counts alike, however many partners it has.
    """
    query, cell, n = (partners[c].to_numpy() for c in ("query", "cell", "n"))
    if not len(query):
        return 1
    linked, at = np.unique(query, return_inverse=True)
    order, rank = np.argsort(at, kind="stable"), np.empty(len(at), np.int64)
    for i in range(0, len(linked), 500):
        place = np.argsort(_cells(queries[linked[i : i + 500]], books, len(books[0]) * len(books[1])), axis=1)
        rows = order[np.searchsorted(at[order], i) : np.searchsorted(at[order], i + 500)]
        rank[rows] = place[at[rows] - i, cell[rows]]
    share = np.bincount(rank, n / np.bincount(at, n)[at]).cumsum()
    return int(np.searchsorted(share, recall * share[-1])) + 1


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the groups of each ``a`` and ``b`` one label, their smallest."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while ((up := label[label]) != label).any():
            label[:] = up


def near_vectors(embeddings: DataFrame, least: float = 0.95, recall: float = RECALL) -> DataFrame:
    """Links of a cosine of at least ``least`` between vectors, and the groups that they connect.

    ``embeddings`` has ``vec_id`` and ``embedding``, all of one length.
    Returns for every row ``vec_id``, ``n_links`` (other rows linked with it),
    ``component_id`` (the smallest id reachable) and ``kept``.  Vectors that
    are null, zero or hold a null or non-finite component link with nothing.
    Equal vectors are compared once.  The codebooks are fitted to up to
    ``SAMPLE`` vectors, and these are compared with all others to find how many
    cells to visit for the share ``recall`` of all partners.  With a ``recall``
    of 1 each vector visits all cells: no link is missed, but every vector is
    compared with every other.  A link found counts for both of its ends.
    """
    spark = embeddings.sparkSession
    folder = new_folder(spark, "near-vectors")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    number = F.col("embedding").cast("array<double>")
    finite = F.forall(number, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists(number, lambda v: v != 0), F.lit(False))
    rows = embeddings.select("vec_id", F.when(usable, number).alias("vector"))
    nodes = rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    nodes = stored(nodes, "nodes")
    drawn = nodes.orderBy(F.xxhash64("node")).limit(SAMPLE).select("node", "vector").toArrow().combine_chunks()
    if not len(drawn):
        return embeddings.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    queries, ids = _unit(drawn["vector"].combine_chunks()), drawn["node"].to_numpy()
    half = queries.shape[1] // 2
    books = [_codebook(queries[:, :half], CODES), _codebook(queries[:, half:], CODES)]
    cells = len(books[0]) * len(books[1])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The partners of every query, counted by the cell where they are at home."""
        for batch in batches:
            for i in range(0, len(batch), 2000):
                part = batch.slice(i, 2000)
                x, node = _unit(part.column("vector")), part.column("node").to_numpy()
                home, found = _cells(x, books, 1)[:, 0], [np.empty(0, np.int64)]
                for j in range(0, len(queries), 1000):
                    query, at = np.nonzero((queries[j : j + 1000] @ x.T >= least) & (ids[j : j + 1000, None] != node))
                    found.append((j + query) * cells + home[at])
                key, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_pydict({"query": key // cells, "cell": key % cells, "n": n})

    partners = nodes.select("node", "vector").mapInArrow(search, "query long, cell long, n long")
    partners = partners.groupBy("query", "cell").agg(F.sum("n").alias("n")).toArrow()
    visits = cells if recall >= 1 else min(cells, max(LEAST_CELLS, 2 * _depth(queries, books, partners, recall)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 2000):
                part = batch.slice(i, 2000)
                cells = _cells(_unit(part.column("vector")), books, visits) if len(part) else np.empty((0, 1), int)
                at = np.repeat(np.arange(len(part)), cells.shape[1])
                home = np.tile(np.arange(cells.shape[1]) == 0, len(part))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cells.ravel(), pa.int64()), pa.array(home), *(part.column(c).take(pa.array(at)) for c in ("node", "copies", "vector"))],
                    ["cell", "home", "node", "copies", "vector"],
                )

    row = np.dtype([("node", "<i8"), ("copies", "<i8"), ("vector", "<f8", (queries.shape[1],))])
    most = max(1, BLOCK_BYTES // row.itemsize)

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write a task's rows, which are sorted by cell, to a file and tell where its blocks are."""

        def parts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for batch in filter(len, batches):
                rows = np.empty(len(batch), row)
                rows["node"], rows["copies"], rows["vector"] = batch.column("node"), batch.column("copies"), _unit(batch.column("vector"))
                yield 2 * batch.column("cell").to_numpy() + batch.column("home").to_numpy(zero_copy_only=False), rows

        uri, blocks = write_blocks(f"{folder}/blocks", parts(), most)
        if blocks:
            key, start, n = np.array(blocks).T
            yield pa.RecordBatch.from_pydict({"cell": key // 2, "home": key % 2 == 1, "uri": [uri] * len(key), "start": start, "n": n})

    def one_sided(guests: np.ndarray, hosts: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which links of guest ``a`` and host ``b`` only the guest finds, since the host does not visit its home."""
        visitor, guest = np.unique(a, return_inverse=True)
        host, at = np.unique(b, return_inverse=True)
        visited = np.zeros((len(host), cells), bool)
        np.put_along_axis(visited, _cells(hosts[host], books, visits), True, axis=1)
        return ~visited[at, _cells(guests[visitor], books, 1)[guest, 0]]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Visitors of a cell, or vectors at home in it, against those at home: one pair of blocks at a time."""
        for batch in batches:
            for pair in batch.to_pylist():
                x, y = (read_part(pair[f"{side}uri"], row, pair[f"{side}start"], pair[f"{side}n"]) for side in ("", "to_"))
                node, at = np.unique(np.concatenate([x["node"], y["node"]]), return_inverse=True)
                links, label = np.zeros(len(node), np.int64), np.arange(len(node))
                for i in range(0, len(x), 1000):
                    left = np.ascontiguousarray(x["vector"][i : i + 1000])
                    for j in range(0, len(y), 1000):
                        near = left @ y["vector"][j : j + 1000].T >= least
                        links[at[i : i + 1000][: len(left)]] += near @ y["copies"][j : j + 1000]
                        a, b = np.nonzero(near)
                        _join(label, at[i + a], at[len(x) + j + b])
                        if len(a) and not pair["home"]:
                            away = one_sided(left, y["vector"][j : j + 1000], a, b)
                            np.add.at(links, at[len(x) + j + b[away]], x["copies"][i + a[away]])
                told = (links > 0) | (label != np.arange(len(node)))
                yield pa.RecordBatch.from_pydict({"node": node[told], "links": links[told], "hub": node[label[told]]})

    placed = nodes.mapInArrow(place, "cell long, home boolean, node long, copies long, vector array<double>")
    # by node too, so that a busy cell is dealt to several tasks
    placed = placed.repartitionByRange("cell", "node").sortWithinPartitions("cell", "home")
    blocks = stored(placed.mapInArrow(save, "cell long, home boolean, uri string, start long, n long"), "places")
    homes = blocks.where("home").select("cell", *(F.col(c).alias(f"to_{c}") for c in ("uri", "start", "n")))
    pairs = blocks.join(homes, "cell")
    work = pairs.agg(F.sum(F.col("n").cast("double") * F.col("to_n"))).first()[0]
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(work / most**2))
    found = stored(pairs.repartition(tasks, "uri", "start", "to_uri", "to_start").mapInArrow(compare, "node long, links long, hub long"), "found")
    hubs = found.select("node", "hub").union(found.select("hub", "hub"))
    answer = found.groupBy("node").agg(F.sum("links").alias("links")).join(bipartite_components(hubs, "node", "hub"), "node")
    answer = stored(nodes.join(answer, "node").select("vector", "links", "component"), "answer")
    return rows.join(answer, "vector", "left").select(
        "vec_id",
        F.coalesce(F.col("links") - 1, F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def document_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the embeddings in ``folder`` at a cosine of 0.95."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
