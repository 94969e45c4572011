"""Incremental merges: newly landed files into an existing table.

Files count in name order: of the records that share a key, the earliest file's
first valid one is inserted, and rows that the table already has never change. All
files that have not been merged yet are cleaned together and compared with the
table's keys once, so a run reads the source and the keys once, however many files
there are. Each file's rows go to their own ``src_file=<name>`` folder. A file is
marked as merged under ``_merged`` after that; a restart skips such files and
redoes the others from scratch.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.operators.cleaning import customers_spec, orders_spec
from retailstar.operators.rules import CleaningSpec, rejected_rows, tag_records
from retailstar.operators.warehouse import WAREHOUSE_SCHEMAS, conform, dim_customers, fact_orders
from retailstar.session import scratch_path
from retailstar.sinks.files import write_table
from retailstar.sinks.versions import children, create_file

FILE_COL = "src_file"
MARKS = "_merged"


def file_names(records: DataFrame) -> list[str]:
    """Distinct landed file names in name order (one small row per file)."""
    return [r[0] for r in records.select(FILE_COL).distinct().orderBy(FILE_COL).collect()]


def _as_duplicates(known: DataFrame, spec: CleaningSpec, key: str) -> DataFrame:
    """Kept records whose key the table has already, tagged like duplicates within a file."""
    dedup = spec.dedup
    reason = dedup.reason if dedup.reason is not None else F.lit(None).cast("string")
    return known.withColumn(f"v_{key}", F.col(key)).withColumns({
        "reason_code": F.lit(dedup.code), "reason": reason, "logged": F.lit(dedup.logged)})


def _write_by_file(df: DataFrame, folder: str) -> None:
    # Replaces only the folders of files that are written now.
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(FILE_COL).parquet(folder)


def _read_merged(spark: SparkSession, table_dir: str, table: str) -> DataFrame:
    schema = T.StructType([*WAREHOUSE_SCHEMAS[table].fields, T.StructField(FILE_COL, T.StringType())])
    return spark.read.schema(schema).parquet(table_dir)


def _merge_files(spark: SparkSession, records: DataFrame, table: str, table_dir: str, rejects_dir: str,
                 spec: CleaningSpec, key: str, to_rows: Callable[[DataFrame], DataFrame]) -> DataFrame:
    marked = set(children(spark, table_dir, MARKS))
    names = file_names(records)
    pending = [name for name in names if quote(name, safe="") not in marked]
    if pending:
        path = scratch_path(spark, "tagged")
        write_table(tag_records(records.where(F.col(FILE_COL).isin(pending)), spec, "rec_no", passthrough=(FILE_COL,),
                                dedup_order=(FILE_COL,)), path)
        tagged = spark.read.parquet(path)
        new = tagged.where("reason_code IS NULL")
        rejected = tagged.where("reason_code IS NOT NULL")
        if marked:
            # Rows of a file without a mark are left over from a run that stopped.
            merged = _read_merged(spark, table_dir, table).where(~F.col(FILE_COL).isin(pending)).select(F.col(key).alias("_merged_key"))
            same = F.col(key).eqNullSafe(F.col("_merged_key"))
            rejected = rejected.unionByName(_as_duplicates(new.join(merged, same, "left_semi"), spec, key), allowMissingColumns=True)
            new = new.join(merged, same, "left_anti")
            # The table is read while its new folders are written, so they are staged first.
            write_table(new, path + "-new")
            new = spark.read.parquet(path + "-new")
        _write_by_file(rejected_rows(rejected, spec, passthrough=(FILE_COL,)), rejects_dir)
        _write_by_file(to_rows(new), table_dir)
        for name in pending:
            create_file(spark, table_dir, MARKS, quote(name, safe=""))
    return conform(_read_merged(spark, table_dir, table), table)


def upsert_orders_by_file(spark: SparkSession, orders: DataFrame, table_dir: str, rejects_dir: str) -> DataFrame:
    """Merge raw order records into the order fact file by file; return the fact."""
    return _merge_files(spark, orders, "fact_orders", table_dir, rejects_dir, orders_spec(), "order_id",
                        lambda kept: fact_orders(kept, passthrough=(FILE_COL,)))


def upsert_customers_by_file(spark: SparkSession, customers: DataFrame, table_dir: str,
                             rejects_dir: str) -> DataFrame:
    """Merge raw customer records into the customer dimension file by file.

    A record is inserted only when no customer merged before, or earlier in
    its file, has the same normalised email (all missing emails count as one).
    """
    return _merge_files(spark, customers, "dim_customers", table_dir, rejects_dir, customers_spec(), "email",
                        lambda kept: dim_customers(kept, passthrough=(FILE_COL,)))
