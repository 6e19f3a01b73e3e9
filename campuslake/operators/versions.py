"""Collapsing versioned extracts to their current state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str | Sequence[str], version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows equal in key and version must be identical (exact repeats of one
    version), so whichever of them is kept, the result is the same.  Rows
    with a NULL version lose to any versioned row of their key.

    Spark plans this as one shuffle on the key; the ``row_number() = 1``
    filter lets it trim each key to one row per task before the shuffle, so
    repeated versions cost little network.  Keys are enrolment-like ids with
    a handful of versions each, so no key can be hot.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc_nulls_last())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def merge_versions(state: DataFrame, changes: DataFrame, key: str | Sequence[str], version: str) -> DataFrame:
    """Upsert ``changes`` into ``state``: per key the newer version wins.

    Unseen keys are inserted and nothing is deleted.  Merging is idempotent
    and order-free, so replaying a batch or merging batches in any order
    gives the same state.
    """
    return latest_version(state.unionByName(changes), key, version)
