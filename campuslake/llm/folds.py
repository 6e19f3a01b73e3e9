"""Which documents a model learns from and which are held out to test it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: str | Column, folds: int, fold: int = 2) -> Column:
    """Whether a document is in the fold that is kept for testing; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % folds == fold, F.lit(False))
