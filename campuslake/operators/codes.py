"""Decoding coded values against the college's code lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def code_domain(codes: DataFrame, domain: str, name: str = "vc_name") -> DataFrame:
    """The ``(vc_code, vc_name)`` pairs of one domain.

    Code lists are keyed by ``(vc_domain, vc_code)``, so a lookup never
    multiplies rows and needs no de-duplication (which would cost a shuffle
    per lookup).
    """
    return codes.where(F.col("vc_domain") == F.lit(domain)).select("vc_code", name)


def decode(df: DataFrame, codes: DataFrame, domain: str, code_col: str, out_col: str, name: str = "vc_name") -> DataFrame:
    """Add ``out_col``: the label of ``code_col`` in ``domain``, NULL if unknown.

    Codes compare exactly (case and spaces count).  The code list is a fixed
    small table, so the lookup is a broadcast hash join with no shuffle.
    """
    lookup = code_domain(codes, domain, name).select(
        F.col("vc_code").alias(f"_code_{out_col}"), F.col(name).alias(out_col)
    )
    return df.join(lookup, df[code_col] == lookup[f"_code_{out_col}"], "left").drop(f"_code_{out_col}")


def unknown_codes(values: DataFrame, codes: DataFrame, domain: str, code_col: str) -> DataFrame:
    """Rows of ``values`` whose non-NULL ``code_col`` is not a code of ``domain``."""
    known = code_domain(codes, domain).select(F.col("vc_code").alias("_known"))
    return values.where(F.col(code_col).isNotNull()).join(
        known, values[code_col] == known["_known"], "left_anti"
    )
