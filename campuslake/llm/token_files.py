"""Token ids of a corpus as flat binary files with 64-bit document offsets.

A token table is a folder of shards in ascending order of document id.  Shard
``name`` has three files: ``name.ids`` (ids of all its documents, one after
another; unsigned, of 16 bits if the vocabulary allows it, else of 32), ``name.offsets`` (signed 64-bit: where each
document begins in the shard, and the end) and ``name.docs`` (signed 64-bit
document ids).  All are little-endian and can be memory-mapped.  The Parquet
table ``shards`` lists them with the number of ids before each shard, so that
``before + offset`` is a document's place in the whole corpus.
"""

from __future__ import annotations

import functools
import json
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from campuslake.llm.ragged import PieceTable, groups_of
from campuslake.llm.stores import new_folder, read_array, write_file

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SHARDS = "shard string, bits int, documents long, tokens long, before long"


@functools.cache
def _encoder(path: str) -> PieceTable:
    """A worker's encoder for a tokenizer that lower-cases, drops white space and encodes word by word."""
    tokenizer = Tokenizer.from_file(path)
    split = json.loads(tokenizer.to_str())["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
    words_of = regex.compile(split).findall
    byte_level = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    normalize, tokenize = tokenizer.normalizer.normalize_str, tokenizer.model.tokenize

    def words(piece) -> list[str]:
        piece = piece[0] if isinstance(piece, tuple) else piece
        return words_of(piece.lower() if piece.isascii() else normalize(piece))

    def encode(fresh: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [[t.id for t in tokenize(w if w.isalpha() and w.isascii() else byte_level(w)[0][0])] for w in fresh]
        length = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((i for word in ids for i in word), np.int32, int(length.sum())), length

    return PieceTable(words, encode, split=re.compile(" ").split)


def write_token_files(documents: DataFrame, tokenizer: str, target: str, end_id: int = END_ID) -> None:
    """Encode every whole text and write the token table ``target``, a folder not yet used.

    ``documents`` has ``doc_id`` and ``text``.  A null text has no ids but the
    end id; documents with equal ids stand side by side, ordered by text; a
    null id sorts first and is stored as the smallest 64-bit number.  A task
    that runs again writes files of another name, and only the shards of
    finished tasks are listed, so lost executors leave the table whole.
    """
    spark = documents.sparkSession
    key = [F.col("doc_id"), F.xxhash64("text")]
    bits = 16 if max(Tokenizer.from_file(tokenizer).get_vocab_size() - 1, end_id) < 2**16 else 32
    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*key)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, name = _encoder(tokenizer), uuid.uuid4().hex
        docs, counts = [], []

        def ids():
            for batch in batches:
                docs.append(np.asarray(batch.column("doc_id").fill_null(-(2**63)), "<i8"))
                for group in groups_of(batch.column("text")):
                    flat, count = encoder.encode_texts(group)
                    counts.append(count + 1)
                    yield np.insert(flat, np.cumsum(count), end_id).astype(f"<u{bits // 8}").tobytes()

        size = write_file(f"{target}/{name}.ids", ids()) // (bits // 8)
        if docs:
            write_file(f"{target}/{name}.docs", [np.concatenate(docs).tobytes()])
            offsets = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype("<i8")
            write_file(f"{target}/{name}.offsets", [offsets.tobytes()])
            yield pa.RecordBatch.from_pydict(
                {"part": [TaskContext.get().partitionId()], "shard": [name], "documents": [sum(map(len, docs))], "tokens": [size]}
            )

    shards = ordered.sortWithinPartitions(*key, "text").mapInArrow(
        write, "part long, shard string, documents long, tokens long"
    )
    before, rows = 0, []
    for row in sorted(shards.collect(), key=lambda r: r.part):  # a row for each task
        rows.append((row.shard, bits, row.documents, row.tokens, before))
        before += row.tokens
    spark.createDataFrame(rows, SHARDS).coalesce(1).write.parquet(f"{target}/shards")


def read_token_files(spark: SparkSession, target: str) -> DataFrame:
    """Each document of a token table: ``doc_id``, ``start`` in the corpus, and ``ids`` (32-bit, little-endian)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                name = f"{target}/{shard['shard']}"
                ids, offsets, docs = (
                    read_array(f"{name}.{kind}", dtype) for kind, dtype in (("ids", f"<u{shard['bits'] // 8}"), ("offsets", "<i8"), ("docs", "<i8"))
                )
                for i in range(0, len(docs), 2000):
                    own = offsets[i : i + 2001]
                    data = pa.py_buffer(ids[own[0] : own[-1]].astype("<u4"))
                    ends = pa.py_buffer((4 * (own - own[0])).astype(np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(docs[i : i + 2000]),
                            pa.array(own[:-1] + shard["before"]),
                            pa.BinaryArray.from_buffers(pa.binary(), len(own) - 1, [None, ends, data]),
                        ],
                        ["doc_id", "start", "ids"],
                    )

    shards = spark.read.schema(SHARDS).parquet(f"{target}/shards")
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return shards.repartition(tasks).mapInArrow(read, "doc_id long, start long, ids binary")


def document_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the documents of ``folder`` as token files and list what they hold, read back.

    Returns ``doc_id``, ``start``, ``n_tokens`` (with the end id) and
    ``ids_crc32`` of the document's bytes in the file.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    target = new_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer, target)
    return read_token_files(spark, target).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
