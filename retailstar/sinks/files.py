"""Table and log writers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a Parquet table at ``path``, replacing it and its schema."""
    df.write.mode(mode).parquet(path)


def write_intermediate(df: DataFrame, path: str) -> None:
    """As :func:`write_table`, but in less space, for tables that only the same load reads."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def write_reject_csv(rejects: DataFrame, path: str) -> None:
    """Write the logged rejects as UTF-8 CSV with header ``source,record_id,reason``.

    The previous log is always replaced, also when there are no rejects.
    """
    (
        rejects.where(F.col("logged"))
        .select("source", "record_id", "reason")
        .write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .csv(path)
    )


def register_tables(spark, out_dir: str, tables, database: str | None = None) -> list[str]:
    """Register written Parquet tables in the session catalog by name.

    Each ``<out_dir>/<name>`` folder becomes an external table, so reports can
    also be written in SQL against ``dim_*`` and ``fact_*``. A name that is
    already registered is refreshed, never dropped or replaced.
    """
    import os

    names = []
    for name in tables:
        full = f"{database}.{name}" if database else name
        if spark.catalog.tableExists(full):
            spark.catalog.refreshTable(full)
        else:
            spark.catalog.createTable(full, path=os.path.join(out_dir, name), source="parquet")
        names.append(full)
    return names
