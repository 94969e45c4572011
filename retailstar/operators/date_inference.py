"""Guess a date column's format from its first value.

Single-machine readers commonly fix one format per column from the first
value they see and give NULL for values in any other format; when the first
value fits no known format they fall back to parsing each value on its own.
This module reproduces that behaviour as an option of the cleaners. Finding
the first value is one partial ``min_by`` aggregation; only that single
value reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.functions.parse import MIXED_TIMESTAMP_FORMATS, parse_timestamp
from retailstar.functions.text import apply_null_tokens


def first_value(df: DataFrame, column: str, order_col: str = "rec_no", null_tokens: bool = True) -> str | None:
    """The first non-NULL value of ``column`` in ``order_col`` order."""
    c = apply_null_tokens(column) if null_tokens else F.col(column)
    row = df.select(c.alias("v"), order_col).where(F.col("v").isNotNull()).agg(
        F.min_by("v", order_col).alias("v")).first()
    return row["v"] if row else None


def infer_format(df: DataFrame, value: str | None, formats=MIXED_TIMESTAMP_FORMATS) -> str | None:
    """The first of ``formats`` that parses ``value``; None when none does."""
    if value is None:
        return None
    probe = df.sparkSession.range(1).select(
        *[parse_timestamp(F.lit(value), f).isNotNull().alias(f"f{i}") for i, f in enumerate(formats)]).first()
    for i, f in enumerate(formats):
        if probe[f"f{i}"]:
            return f
    return None
