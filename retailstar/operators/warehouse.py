"""Star schema: three dimensions, three facts and the pre-load key check.

Builders take clean frames (as returned by the cleaners, optionally with
the internal ``_bad`` flag and ``record_id`` text) and return frames in the
warehouse's declared schemas. Orphan foreign keys are kept by design.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.functions.calendar import month_name, weekday_monday0

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_customers": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]),
    "dim_products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DecimalType(18, 4)),
        T.StructField("currency", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
    ]),
    "dim_date": T.StructType([
        T.StructField("date_id", T.DateType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("weekday", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
    ]),
    "fact_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("date_id", T.DateType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(18, 4)),
        T.StructField("total_amount", T.DecimalType(29, 4)),
        T.StructField("currency", T.StringType()),
        T.StructField("status", T.StringType()),
    ]),
    "fact_payments": T.StructType([
        T.StructField("payment_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("date_id", T.DateType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 4)),
        T.StructField("currency", T.StringType()),
    ]),
    "fact_events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("date_id", T.DateType()),
        T.StructField("event_type", T.StringType()),
    ]),
}

PRIMARY_KEYS = {
    "dim_customers": "customer_id",
    "dim_products": "product_id",
    "dim_date": "date_id",
    "fact_orders": "order_id",
    "fact_payments": "payment_id",
    "fact_events": "event_id",
}

WAREHOUSE_TABLES = tuple(WAREHOUSE_SCHEMAS)

# Timestamp column of each dated source.
TIMESTAMP_COLUMNS = {
    "orders": "order_timestamp",
    "payments": "payment_timestamp",
    "events": "event_timestamp",
}

_INTERNAL = ("_bad", "record_id")


def conform(df: DataFrame, table: str, keep_internal: bool = False, passthrough: Sequence[str] = ()) -> DataFrame:
    """Select and cast ``df`` to the declared schema of ``table`` by name, with the ``passthrough`` columns."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in WAREHOUSE_SCHEMAS[table].fields]
    if keep_internal:
        cols += [F.col(c) for c in _INTERNAL if c in df.columns]
    return df.select(*cols, *passthrough)


def dim_customers(customers: DataFrame, keep_internal: bool = False, passthrough: Sequence[str] = ()) -> DataFrame:
    """Clean customers in the dimension's schema (no history, natural key)."""
    return conform(customers, "dim_customers", keep_internal, passthrough)


def dim_products(products: DataFrame, keep_internal: bool = False) -> DataFrame:
    """Clean products in the dimension's schema, inactive ones included."""
    return conform(products, "dim_products", keep_internal)


def calendar_dates(orders: DataFrame, payments: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct calendar dates of the clean order, payment and event times."""
    parts = [
        df.select(F.to_date(F.col(TIMESTAMP_COLUMNS[name])).alias("date_id"))
        for name, df in (("orders", orders), ("payments", payments), ("events", events))
    ]
    dates = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return dates.where(F.col("date_id").isNotNull()).distinct()


def dim_date(orders: DataFrame, payments: DataFrame, events: DataFrame) -> DataFrame:
    """Sparse date dimension: only dates that occur, with calendar attributes."""
    d = F.col("date_id")
    return conform(
        calendar_dates(orders, payments, events).select(
            d,
            F.dayofmonth(d).alias("day"),
            F.month(d).alias("month"),
            F.year(d).alias("year"),
            weekday_monday0(d).alias("weekday"),
            month_name(d).alias("month_name"),
        ),
        "dim_date",
    )


def fact_orders(orders: DataFrame, keep_internal: bool = False, passthrough: Sequence[str] = ()) -> DataFrame:
    """Clean orders dated by day, with the exact line total."""
    return conform(
        orders.withColumns({
            "date_id": F.to_date("order_timestamp"),
            "total_amount": F.col("quantity") * F.col("unit_price"),
        }),
        "fact_orders",
        keep_internal,
        passthrough,
    )


def fact_payments(payments: DataFrame, keep_internal: bool = False) -> DataFrame:
    """Clean payments dated by day; an unparsed time leaves date_id NULL."""
    return conform(payments.withColumn("date_id", F.to_date("payment_timestamp")), "fact_payments",
                   keep_internal)


def fact_events(events: DataFrame, keep_internal: bool = False) -> DataFrame:
    """Clean events dated by day."""
    return conform(events.withColumn("date_id", F.to_date("event_timestamp")), "fact_events",
                   keep_internal)


def build_tables(clean: dict[str, DataFrame], keep_internal: bool = False) -> dict[str, DataFrame]:
    """All six warehouse tables from the five clean frames."""
    return {
        "dim_customers": dim_customers(clean["customers"], keep_internal),
        "dim_products": dim_products(clean["products"], keep_internal),
        "dim_date": dim_date(clean["orders"], clean["payments"], clean["events"]),
        "fact_orders": fact_orders(clean["orders"], keep_internal),
        "fact_payments": fact_payments(clean["payments"], keep_internal),
        "fact_events": fact_events(clean["events"], keep_internal),
    }


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key and type violations of the tables about to be loaded.

    One row per (table_name, problem, key_value): ``null_key`` for rows
    without a key, ``repeated_key`` for a key held by several rows and
    ``bad_value`` for rows whose id or number text did not parse (when the
    frames carry the internal ``_bad`` flag). ``rows`` counts the affected
    rows. Each check is one partial aggregation over the key column.
    """
    parts = []
    for name, df in tables.items():
        key = PRIMARY_KEYS[name]
        counts = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("rows"))
        problems = counts.where(F.col("_k").isNull() | (F.col("rows") > 1)).select(
            F.lit(name).alias("table_name"),
            F.when(F.col("_k").isNull(), F.lit("null_key")).otherwise(F.lit("repeated_key")).alias("problem"),
            F.col("_k").cast("string").alias("key_value"),
            F.col("rows").cast("bigint").alias("rows"),
        )
        parts.append(problems)
        if "_bad" in df.columns:
            bad = (
                df.where(F.col("_bad"))
                .groupBy(F.col("record_id").alias("key_value"))
                .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
                .select(F.lit(name).alias("table_name"), F.lit("bad_value").alias("problem"),
                        "key_value", "rows")
            )
            parts.append(bad)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class KeyViolationError(RuntimeError):
    """Raised when the warehouse tables fail the key check; nothing was replaced.

    ``total`` counts all violations; ``violations`` holds the first few of them.
    """

    def __init__(self, violations: list, total: int, path: str | None = None):
        self.violations, self.total = violations, total
        shown = ", ".join(f"{r.table_name}.{r.problem}={r.key_value}({r.rows})" for r in violations)
        super().__init__(f"{total} key violation(s)" + (f", listed in {path}" if path else "") + f": {shown}")


def require_valid_keys(violations: DataFrame, path: str | None = None) -> None:
    """Raise :class:`KeyViolationError` if there is any violation."""
    total = violations.count()
    if total:
        raise KeyViolationError(violations.orderBy("table_name", "problem", "key_value").take(10), total, path)
