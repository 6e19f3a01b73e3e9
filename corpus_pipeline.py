"""Prepare a corpus for training: keep good documents, one of each group, without leaks or personal data, as tokens.

Each stage takes the documents that the one before it kept, and ``run`` stores
them between stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.llm import byte_bpe, decontamination, near_copies, personal_data, quality
from campuslake.llm.stores import new_folder
from campuslake.sources.sinks import checkpoint_root


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of good quality, by a classifier learned from the labels in ``sf_dir``."""
    checkpoint_root(spark)
    measured = docs.select("doc_id", quality.text_statistics(F.col("text")).alias("statistics"))
    model = quality.fit(quality.labelled_statistics(measured, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return docs.where(quality.text_score(F.col("text"), model) >= quality.THRESHOLD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id; rows without an id stay."""
    groups = near_copies.near_copies(docs)
    others = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark in ``sf_dir``."""
    leaks = decontamination.benchmark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    return personal_data.pseudonymise(docs, "corpus").withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and token ids of each document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
    return docs.select("doc_id", byte_bpe.encode_text(F.col("text"), ranks).alias("token_ids"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("personal data", hide_personal_data),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    folder = new_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
