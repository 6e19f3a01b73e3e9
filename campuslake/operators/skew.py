"""Joins with a lookup table where one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent with more than one in so many rows, so there are fewer frequent keys than this.
FREQUENT_ONE_IN = 1000


def frequent_keys(rows: DataFrame, key: str) -> DataFrame:
    """The keys that hold more than a thousandth of ``rows``, checkpointed; fewer than a thousand."""
    total = rows.count()
    return rows.groupBy(key).count().where(F.col("count") * FREQUENT_ONE_IN > total).select(key).checkpoint()


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, frequent: DataFrame) -> DataFrame:
    """Inner join of ``rows`` with ``lookup``, which has each key once, without gathering a frequent key's rows.

    Rows with a key in ``frequent`` (see ``frequent_keys``) stay where they
    are and find their lookup row by broadcast; the others are shuffled.
    """
    few = F.broadcast(lookup.join(F.broadcast(frequent), key, "left_semi"))
    others = rows.join(F.broadcast(frequent), key, "left_anti")
    return rows.join(few, key).unionByName(others.join(lookup, key))
