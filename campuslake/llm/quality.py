"""Text quality by regularised quadratic discriminant analysis of document statistics.

Each class of labelled documents is a normal distribution of a few statistics
of the whole text, transformed so that they spread evenly.  Its covariance is
shrunk towards its diagonal.  A document's score is the probability of the
good class, from the difference of the two log densities.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.llm.folds import held_out
from campuslake.llm.ragged import groups_of
from campuslake.sources.sinks import checkpoint_root

STATISTICS = (
    "words", "word length", "capitals", "symbols", "digits", "stops", "commas", "lines", "distinct words", "repeats",
)
SHRINKAGE = 0.05
THRESHOLD = 0.7
#: So many words of ordinary prose are added to each text, which steadies the ratios of short ones.
_EXTRA = 20
_UPPER, _LOWER, _DIGITS = slice(65, 91), slice(97, 123), slice(48, 58)
_SYMBOLS = [ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]


def statistics(text: str) -> tuple[float, ...]:
    """The values of ``STATISTICS`` for a whole text, on logarithmic scales."""
    data = text.encode()
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = data.lower().split()
    n, size = max(len(words), 1), max(len(data), 1)
    letters = max(int(count[_UPPER].sum() + count[_LOWER].sum() + count[128:].sum()), 1)
    return (
        math.log(n),
        math.log((size + 7 * _EXTRA) / (n + _EXTRA)),
        math.log((count[_UPPER].sum() + 0.1 * _EXTRA) / (letters + 5 * _EXTRA) + 0.02),
        math.log(count[_SYMBOLS].sum() / size + 0.005),
        math.log(count[_DIGITS].sum() / size + 0.02),
        math.log((count[46] + 0.08 * _EXTRA) / (n + _EXTRA)),
        math.log((count[44] + 0.06 * _EXTRA) / (n + _EXTRA)),
        math.log((count[10] + 0.02 * _EXTRA) / (n + _EXTRA) + 0.02),
        math.log((len(set(words)) + _EXTRA) / (n + _EXTRA) ** 0.85),
        math.log(sum(map(eq, words, words[1:])) / (n + _EXTRA) + 0.02),
    )


def text_statistics(text: Column) -> Column:
    """Statistics of whole texts as array<double>; a null text counts as empty."""

    @F.arrow_udf("array<double>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [statistics(text) for group in groups_of(batch) for text in group]
            yield pa.array(rows, pa.list_(pa.float64()))

    return measure(text)


@dataclasses.dataclass
class Discriminant:
    """Two normal distributions, each with the inverse of its covariance's Cholesky factor."""

    means: list[np.ndarray]
    inverses: list[np.ndarray]
    log_prior: list[float]

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        log_density = [
            prior + np.log(np.diag(inverse)).sum() - 0.5 * (((x - mean) @ inverse.T) ** 2).sum(axis=1)
            for mean, inverse, prior in zip(self.means, self.inverses, self.log_prior)
        ]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -700, 700)))


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit the classes to ``labelled``: ``statistics`` and ``quality`` (0 or 1; other rows are left out).

    Only sums of the statistics and of their products reach the driver.
    A class with no rows gets a very wide distribution around the other's
    mean; with no rows at all every score is one half.
    """
    d = len(STATISTICS)
    x = [F.lit(1.0), *(F.col("statistics")[i] for i in range(d))]
    cells = [(i, j) for i in range(d + 1) for j in range(i + 1)]
    total = np.zeros((2, d + 1, d + 1))
    classes = labelled.where("quality in (0, 1)").groupBy(F.col("quality").cast("int").alias("quality"))
    for label, *sums in classes.agg(*(F.sum(x[i] * x[j]) for i, j in cells)).collect():
        for (i, j), value in zip(cells, sums):
            total[label, i, j] = total[label, j, i] = value
    both = total.sum(axis=0)
    means, inverses, prior = [], [], []
    for own in total:
        n = own[0, 0]
        mean = own[0, 1:] / n if n else both[0, 1:] / max(both[0, 0], 1)
        covariance = own[1:, 1:] / n - np.outer(mean, mean) if n else np.eye(d) * 100
        spread = np.diag(np.diag(covariance).clip(1e-3))
        covariance = (1 - shrinkage) * covariance + shrinkage * spread + 1e-3 * np.eye(d)
        means.append(mean)
        inverses.append(np.linalg.inv(np.linalg.cholesky(covariance)))
        prior.append(math.log((n + 1) / (both[0, 0] + 2)))
    return Discriminant(means, inverses, prior)


def quality_score(stats: Column, model: Discriminant) -> Column:
    """Score between 0 and 1; the higher, the likelier is the good class."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(model.probability(np.asarray(batch.flatten()).reshape(-1, len(STATISTICS))))

    return score(stats)


def text_score(text: Column, model: Discriminant) -> Column:
    """Score of whole texts, as ``quality_score`` gives it for their statistics."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [statistics(text) for group in groups_of(batch) for text in group]
            yield pa.array(model.probability(np.array(rows, np.float64).reshape(-1, len(STATISTICS))))

    return score(text)


def labelled_statistics(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of the documents whose fold is for learning, with their labels."""
    labels = labels.where(~held_out("doc_id", 4)).select("doc_id", "quality")
    return documents.select("doc_id", "statistics").join(labels, "doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of ``folder``, learned from three quarters of its labels.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted``: 1 from a
    score of 0.7.
    """
    checkpoint_root(spark)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    measured = documents.select("doc_id", text_statistics(F.col("text")).alias("statistics")).checkpoint()
    model = fit(labelled_statistics(measured, spark.read.parquet(f"{folder}/labels.parquet")))
    scored = measured.select("doc_id", held_out("doc_id", 4).alias("held_out"), quality_score(F.col("statistics"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
