"""Customer dimension with dated versions of name and city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retailstar.functions.calendar import round_money
from retailstar.functions.parse import parse_integer, parse_timestamp
from retailstar.functions.text import apply_null_tokens, strip_text
from retailstar.operators.cleaning import EVENT_TIME_FORMAT, REASON_INVALID_TIMESTAMP, REASON_MISSING_CUSTOMER


def tag_changes(changes: DataFrame) -> DataFrame:
    """Change records with typed columns; ``reason`` tells why one without a customer or a valid time is rejected."""
    tagged = changes.select(
        F.lit("customer_changes").alias("source"),
        "rec_no",
        apply_null_tokens("customer_id").alias("record_id"),
        strip_text(apply_null_tokens("full_name")).alias("full_name"),
        apply_null_tokens("city").alias("city"),
        parse_timestamp(apply_null_tokens("changed_at"), EVENT_TIME_FORMAT).alias("changed_at"),
    )
    code = F.when(F.col("changed_at").isNull(), "invalid_timestamp").when(
        F.col("record_id").isNull(), "missing_customer_id")
    reason = F.when(F.col("changed_at").isNull(), REASON_INVALID_TIMESTAMP).when(
        F.col("record_id").isNull(), REASON_MISSING_CUSTOMER)
    return tagged.select("*", parse_integer(F.col("record_id")).alias("customer_id"), code.alias("reason_code"),
                         reason.alias("reason"), code.isNotNull().alias("logged"))


def customer_versions(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per version of each clean customer, from the first record on.

    ``customers`` are clean rows with ``rec_no``, ``changes`` come from
    :func:`tag_changes`. The last change of a day counts, and a day that
    changes nothing starts no version. Changes are reduced to one per day
    before the window, so it grows with days, not with records.
    """
    state = F.struct("full_name", "city")
    first = customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min_by(state, "rec_no").alias("state"))
    daily = (
        changes.where(F.col("reason").isNull() & F.col("customer_id").isNotNull())
        .groupBy("customer_id", F.to_date("changed_at").alias("valid_from"))
        .agg(F.max_by(state, F.struct("changed_at", "rec_no")).alias("state"))
        .join(first.select("customer_id"), "customer_id", "left_semi")
    )
    days = first.withColumn("valid_from", F.lit(None).cast("date")).unionByName(daily).select(
        "customer_id", "valid_from", "state.full_name", "state.city")
    order = Window.partitionBy("customer_id").orderBy(F.col("valid_from").asc_nulls_first())
    same = F.col("full_name").eqNullSafe(F.col("_name")) & F.col("city").eqNullSafe(F.col("_city"))
    versions = days.withColumns({"_name": F.lag("full_name").over(order), "_city": F.lag("city").over(order)}).where(
        F.col("valid_from").isNull() | ~same)
    return versions.withColumn("valid_to", F.lead("valid_from").over(order)).select(
        "customer_id", "full_name", "city", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def revenue_by_city_at_order(fact_orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Monthly orders and revenue by the city that the customer's version of the order's day names."""
    daily = fact_orders.groupBy("customer_id", "date_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("total_amount").alias("_sum"))
    valid = (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("date_id"))) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("date_id")))
    return daily.join(versions.select("customer_id", "city", "valid_from", "valid_to"), "customer_id").where(valid).groupBy(
        F.year("date_id").alias("year"), F.month("date_id").alias("month"), "city").agg(
        F.sum("_orders").cast("bigint").alias("orders"), round_money(F.sum("_sum")).alias("revenue"))
