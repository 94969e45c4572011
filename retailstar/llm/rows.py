"""Pass ids and texts through Python steps unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``_id`` and ``_text`` only; the id as text, since pandas would turn integers beside nulls into floats."""
    return docs.select(F.col(id_col).cast("string").alias("_id"), F.col(text_col).alias("_text"))


def restore_id(result: DataFrame, docs: DataFrame, id_col: str) -> DataFrame:
    """Give ``_id`` its name and type again."""
    named = F.col("_id").cast(docs.schema[id_col].dataType).alias(id_col)
    return result.select(named, *[c for c in result.columns if c != "_id"])
