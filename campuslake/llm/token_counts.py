"""Token counts of texts of any length under a byte-level BPE file.

A text of up to ``chunk`` characters is counted at once.  A longer one is cut
into chunks that overlap and that different tasks encode.  The split pattern
of these tokenizers never looks back: once two neighbouring chunks begin a
word at the same place, they agree on all that follows.  So the chunks are
spliced at a word start which both have in their overlap, far enough from the
end of the first that what lies behind can't change it.  Where there is none,
as within one endless word, the text is cut anew with longer chunks and wider
overlaps, until it is a single chunk if need be.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from campuslake.llm.byte_bpe import SPLIT_PATTERN
from campuslake.sources.sinks import stored

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Characters of a chunk and of the part that it shares with the next one.
CHUNK, OVERLAP = 1 << 15, 1 << 8
#: Tokens above which a document is marked as too long.
TOKEN_LIMIT = 512
#: Characters of words whose counts a worker remembers.
REMEMBERED = 8_000_000
#: Any character of a script that may have gained letters since the tokenizer's own tables were made.
_NEW_LETTERS = re.compile("[^\0-\u0530\u2010-\u2027\u3040-\u30fe\u4e00-\u9fa5]").search

CHUNKS = "digest string, number long, start long, last boolean, text string"
ZONE = "array<struct<at: long, before: long>>"
ENDS = f"digest string, border long, left {ZONE}, right {ZONE}, total long"


def word_splitter(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """Splits a text into the words that a byte-level tokenizer encodes separately."""
    split, own_split = regex.compile(SPLIT_PATTERN).findall, tokenizer.pre_tokenizer.pre_tokenize_str

    def words_of(text: str) -> list[str]:
        return [text[start:end] for _, (start, end) in own_split(text)] if _NEW_LETTERS(text) else split(text)

    return words_of


class WordCounter(dict):
    """Tokens of each word, by the tokenizer itself when a word is first met."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        parts = json.loads(self.tokenizer.to_str())
        split = parts["pre_tokenizer"] or {}
        if parts["normalizer"] or split.get("type") != "ByteLevel" or not split["use_regex"] or split["add_prefix_space"]:
            raise ValueError(f"{path} is no byte-level tokenizer that splits by the usual pattern")
        #: Strings that are tokens wherever they stand; texts are split there first.
        special = [token["content"] for token in parts["added_tokens"]]
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.longest_special = max(map(len, special), default=0)
        self.words_of = word_splitter(self.tokenizer)
        self.room = REMEMBERED

    def __missing__(self, word: str) -> int:
        if self.room < 0:
            self.clear()
            self.room = REMEMBERED
        self.room -= len(word) + 50
        n = self[word] = len(self.tokenizer.encode(word, add_special_tokens=False))
        return n

    def words(self, text: str) -> list[str]:
        """The words that are encoded separately; put together they are the text."""
        if self.special is None or not self.special.search(text):
            return self.words_of(text)
        parts = self.special.split(text)  # every other part is a special string
        return [word for i, part in enumerate(parts) for word in ([part] if i % 2 else self.words_of(part))]

    def count(self, text: str | None) -> int:
        return sum(map(self.__getitem__, self.words(text))) if text else 0


@functools.cache
def _counter(path: str) -> WordCounter:
    return WordCounter(path)


def _count(text: Column, tokenizer: str) -> Column:
    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(tokenizer)
        for batch in batches:
            yield pa.array([counter.count(text.as_py()) for text in batch], pa.int64())

    return count(text)


def _cut(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Overlapping chunks of ``texts`` (digest, text); those of equal texts once, dealt over all tasks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, text in zip(batch.column("digest"), batch.column("text")):
                text, digest = text.as_py(), digest.as_py()
                starts = range(0, max(len(text) - overlap, 1), chunk - overlap)
                for number, start in enumerate(starts):
                    row = (digest, number, start, number == len(starts) - 1, text[start : start + chunk])
                    yield pa.RecordBatch.from_pylist([dict(zip(("digest", "number", "start", "last", "text"), row))])

    return texts.mapInArrow(cut, CHUNKS).dropDuplicates(["digest", "number"])


def _encode_chunks(chunks: DataFrame, tokenizer: str, overlap: int) -> DataFrame:
    """For each border between chunks the word starts that either side has there, with the tokens before them."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        # A border is proven if the characters that could still change it are within the chunk.
        margin = max(counter.longest_special, 2)
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                words = counter.words(row["text"])
                at = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))])
                before = np.concatenate([[0], np.cumsum(np.fromiter(map(counter.__getitem__, words), np.int64, len(words)))])

                def zone(inside: np.ndarray) -> list[dict]:
                    return [{"at": a + row["start"], "before": b} for a, b in zip(at[inside].tolist(), before[inside].tolist())]

                end = len(row["text"])
                if row["number"]:
                    rows.append({"digest": row["digest"], "border": row["number"], "right": zone(at < overlap)})
                rows.append(
                    {"digest": row["digest"], "border": row["number"] + 1, "total": int(before[-1])}
                    if row["last"]
                    else {"digest": row["digest"], "border": row["number"] + 1, "left": zone((at >= end - overlap) & (at <= end - margin))}
                )
            yield pa.RecordBatch.from_pylist(rows, _ENDS_ARROW)

    return chunks.mapInArrow(encode, ENDS)


_ZONE_ARROW = pa.list_(pa.struct([("at", pa.int64()), ("before", pa.int64())]))
_ENDS_ARROW = pa.schema(
    [("digest", pa.string()), ("border", pa.int64()), ("left", _ZONE_ARROW), ("right", _ZONE_ARROW), ("total", pa.int64())]
)


def _splice(ends: DataFrame) -> DataFrame:
    """``digest`` and ``n_tokens`` of each text, NULL where two neighbouring chunks have no common word start."""
    borders = ends.groupBy("digest", "border").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("left", "right", "total")])
    common = F.array_min(F.array_intersect("left.at", "right.at"))

    def before(side: str) -> Column:
        return F.element_at(F.col(f"{side}.before"), F.array_position(f"{side}.at", F.col("common")).cast("int"))

    # Tokens of the left chunk up to the border, less those that the right one has before it.
    own = F.coalesce("total", F.when(F.col("common").isNotNull(), before("left") - before("right")))
    counted = borders.withColumn("common", common).select("digest", own.alias("own"))
    return counted.groupBy("digest").agg(F.when(F.bool_and(F.col("own").isNotNull()), F.sum("own")).alias("n_tokens"))


def count_long_texts(texts: DataFrame, tokenizer: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``digest`` and ``n_tokens`` of each of ``texts`` (digest, text), counted in chunks."""
    found = []
    while True:
        counts = stored(_splice(_encode_chunks(_cut(texts, chunk, overlap), tokenizer, overlap)), "token-counts")
        found.append(counts.where("n_tokens is not null"))
        failed = counts.where("n_tokens is null").select("digest")
        if failed.isEmpty():
            return reduce(DataFrame.unionByName, found)
        texts = texts.join(failed, "digest", "left_semi")
        overlap *= 16
        chunk = max(4 * chunk, 4 * overlap)


def count_tokens(documents: DataFrame, tokenizer: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Tokens of each whole text of ``documents`` under the tokenizer file ``tokenizer``.

    Special strings within texts count as the tokenizer has them by default;
    none are added.  Returns ``doc_id``, ``n_bytes`` (of UTF-8) and
    ``n_tokens`` for each row, repeated rows too; a null text counts as an
    empty one, with 0 of both.  Other columns are ignored.  Equal long texts
    are encoded once.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.length("text") > chunk
    size = F.octet_length("text").cast("long").alias("n_bytes")
    short = rows.where(~is_long).select("doc_id", size, _count(F.col("text"), tokenizer).alias("n_tokens"))
    long = rows.where(is_long).withColumn("digest", F.sha2("text", 256))
    counts = count_long_texts(long.select("digest", "text"), tokenizer, chunk, overlap)
    return short.unionByName(long.select("doc_id", "digest", size).join(counts, "digest").drop("digest"))


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Size and tokens of every document in ``folder``, and whether it has more tokens than ``TOKEN_LIMIT``."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
