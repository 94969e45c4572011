"""Landed source tables stored as Parquet, one folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Table names of the five landed sources, by source.
SOURCE_TABLES = {
    "customers": "shop_customers",
    "orders": "shop_orders",
    "products": "shop_products",
    "payments": "shop_payments",
    "events": "shop_events",
}


# Text columns of each landed table, in stored order.
SOURCE_COLUMNS = {
    "customers": ("customer_id", "full_name", "email", "phone", "city", "created_at"),
    "orders": ("order_id", "customer_id", "product_id", "quantity", "unit_price", "currency",
               "status", "order_timestamp"),
    "products": ("product_id", "product_name", "category", "price", "currency", "is_active"),
    "payments": ("payment_id", "order_id", "amount", "currency", "payment_method",
                 "payment_timestamp"),
    "events": ("event_id", "customer_id", "product_id", "event_type", "event_timestamp"),
}


def source_schema(source: str) -> T.StructType:
    """Declared schema of a landed table: ``rec_no``, text columns, ``arrived_at`` for events, ``src_file``."""
    fields = [T.StructField("rec_no", T.LongType())]
    fields += [T.StructField(c, T.StringType()) for c in SOURCE_COLUMNS[source]]
    if source == "events":
        fields.append(T.StructField("arrived_at", T.TimestampNTZType()))
    fields.append(T.StructField("src_file", T.StringType()))
    return T.StructType(fields)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_source(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read one landed source table by source name (``customers`` ...).

    The schema is declared, so no footer is read to infer it.
    """
    path = f"{data_dir.rstrip('/')}/{SOURCE_TABLES[source]}.parquet"
    return spark.read.schema(source_schema(source)).parquet(path)


def read_sources(spark: SparkSession, data_dir: str, sources=tuple(SOURCE_TABLES)) -> dict[str, DataFrame]:
    """Read the landed source tables as a dict keyed by source name."""
    return {s: read_source(spark, data_dir, s) for s in sources}
