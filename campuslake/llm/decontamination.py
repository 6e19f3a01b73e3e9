"""Passages of benchmark items in documents, found by SimHash and compared by weighted shingles.

A window as long as an item can only be similar to it if the two share a
shingle, so windows are taken where a document has a shingle of some item.
The fingerprint of each is cut into one block more than the radius.  Any two
fingerprints within the radius agree in a block, so joining windows and items
of a size on equal blocks misses none.  Pairs within the radius are then
compared exactly.  All of it is Spark SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.sources.sinks import checkpoint_root

WIDTH = 5
SIMILARITY = 0.8
RADIUS = 19
#: Items are looked for in blocks of so many, which bounds what each task holds of them.
ITEMS_AT_ONCE = 20_000


def words(text: Column) -> Column:
    """Words in lower case without punctuation; none for a null text."""
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", " "))
    return F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, " "))


def shingles(tokens: Column, width: int) -> Column:
    """Hashes of all runs of ``width`` words, in order, repeated ones too."""
    run = lambda i: F.xxhash64(*(F.get(tokens, i + k) for k in range(width)))
    return F.when(F.size(tokens) >= width, F.transform(F.sequence(F.lit(0), F.size(tokens) - width), run)).otherwise(
        F.array().cast("array<bigint>")
    )


def fingerprint(hashes: Column) -> Column:
    """64-bit SimHash: each bit as most of the hashes have it."""
    bit = lambda b: F.aggregate(
        hashes, F.lit(0), lambda total, h: total + F.when(F.getbit(h, b) == 1, 1).otherwise(-1)
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(63)),
        F.lit(0).cast("bigint"),
        lambda bits, b: bits.bitwiseOR(F.when(bit(b) > 0, F.call_function("shiftleft", F.lit(1).cast("bigint"), b)).otherwise(F.lit(0).cast("bigint"))),
    )


def blocks(bits: Column, count: int) -> Column:
    """The fingerprint in ``count`` blocks of bits, each with its number."""
    edges = [64 * i // count for i in range(count + 1)]
    return F.array(*(
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("value"))
        for i, (low, high) in enumerate(zip(edges, edges[1:]))
    ))


def similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two bags of shingles, each weighing as often as it occurs."""
    times = lambda bag, x: F.size(F.filter(bag, lambda y: y == x))
    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda total, x: total + F.least(times(a, x), times(b, x)))
    return shared / (F.size(a) + F.size(b) - shared)


def _find(documents: DataFrame, items: DataFrame, width: int, radius: int, least: float) -> DataFrame:
    """Leaks of ``items`` (``item_id``, ``hashes``, ``size``), all with shingles of ``width`` words.

    The steps are checkpointed apart: Spark would else push filters on what a
    step computes below the joins before it, and compute it there for each row.
    """
    anchors = items.select("size", F.posexplode_outer("hashes").alias("offset", "hash")).distinct()
    found = (
        documents.select("doc_id", "words", F.posexplode_outer(shingles(F.col("words"), width)).alias("at", "hash"))
        .join(F.broadcast(anchors), "hash")  # at most ITEMS_AT_ONCE items
        .select("doc_id", "size", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start"), "words")
        .select("doc_id", "size", "start", F.slice("words", F.col("start") + 1, F.col("size")).alias("window"))
        .distinct()
        .checkpoint()
    )

    def cut(df: DataFrame) -> DataFrame:
        marked = df.withColumn("bits", fingerprint(F.col("hashes"))).checkpoint()
        return marked.withColumn("part", F.explode(blocks(F.col("bits"), radius + 1)))

    windows = cut(found.select("doc_id", "size", "start", shingles(F.col("window"), width).alias("hashes")))
    near = (
        windows.alias("w").join(F.broadcast(cut(items)).alias("i"), ["size", "part"])
        .where(F.bit_count(F.col("w.bits").bitwiseXOR(F.col("i.bits"))) <= radius)
        .select("doc_id", "item_id", "start", F.col("w.hashes").alias("a"), F.col("i.hashes").alias("b"))
        .distinct()
        .checkpoint()
    )
    return near.select("doc_id", "item_id", "start", similarity(F.col("a"), F.col("b")).alias("similarity")).where(F.col("similarity") >= least)


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, width: int = WIDTH, least: float = SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """Documents with a passage like a benchmark item, one row for each document and item.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``.  Returns ``doc_id``, ``item_id``, ``start`` (the first word of
    the most similar window, from 0) and ``similarity``.  Items with fewer
    words than ``width`` are looked for whole; items and documents without
    words match nothing.
    """
    checkpoint_root(documents.sparkSession)
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).checkpoint()
    items = items.withColumn("size", F.size("words")).where("size > 0")
    parts = max(1, -(-items.count() // ITEMS_AT_ONCE))
    widths = [row.width for row in items.select(F.least("size", F.lit(width)).alias("width")).distinct().collect()]
    documents = documents.select("doc_id", words(F.col("text")).alias("words"))
    found = [
        _find(documents, items.where((F.least("size", F.lit(width)) == w) & (F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part))
              .select("item_id", "size", shingles(F.col("words"), w).alias("hashes")).checkpoint(), w, radius, least)
        for w in sorted(widths) for part in range(parts)
    ]
    if not found:
        return documents.sparkSession.createDataFrame([], "doc_id long, item_id long, start int, similarity double")
    best = F.max(F.struct("similarity", -F.col("start"))).alias("best")
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.col2")).alias("start"), "best.similarity"
    )


def document_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items of ``folder`` that its documents contain."""
    return benchmark_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
