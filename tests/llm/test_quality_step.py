"""The corpus step that keeps good documents, on made-up texts."""

from __future__ import annotations

import contextlib
import io

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from campuslake.llm import quality

# Made-up texts: prose and symbols.
TEXTS = [None, "", *(f"The {i} rivers, and the towns near them, are old." if i % 2 else f"#### {i} <<>> $$ %% {i}" for i in range(60))]


@pytest.fixture
def documents(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


def test_texts_are_measured_and_scored_by_one_worker_each(spark, documents, tmp_path):
    spark.createDataFrame([(i, i % 2) for i in range(len(TEXTS))], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_good(spark, documents, str(tmp_path))
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        kept.explain("simple")
    assert plan.getvalue().count("ArrowEvalPython") == 1
    assert {row.doc_id for row in kept.collect()} >= {i for i, text in enumerate(TEXTS) if text and text.startswith("The")}


def test_classes_have_the_moments_of_their_statistics(documents):
    measured = documents.select(quality.text_statistics(F.col("text")).alias("statistics"), (F.col("doc_id") % 3).alias("quality"))
    model = quality.fit(measured)
    for label in (0, 1):
        own = np.array([quality.statistics(text or "") for i, text in enumerate(TEXTS) if i % 3 == label])
        covariance = (1 - quality.SHRINKAGE) * np.cov(own.T, bias=True)
        covariance += quality.SHRINKAGE * np.diag(np.var(own, axis=0).clip(1e-3)) + 1e-3 * np.eye(own.shape[1])
        assert np.allclose(model.means[label], own.mean(axis=0))
        assert np.allclose(np.linalg.inv(model.inverses[label].T @ model.inverses[label]), covariance, atol=2e-4)
    two_steps = quality.quality_score(quality.text_statistics(F.col("text")), model)
    rows = documents.select(quality.text_score(F.col("text"), model).alias("one"), two_steps.alias("two")).collect()
    assert np.allclose([row.one for row in rows], [row.two for row in rows])
