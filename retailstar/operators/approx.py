"""Approximate aggregates for large event and order volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of the distinct-count sketch, as a power of two: small counts are near exact, and large
# ones have a relative standard deviation of under 1%.
DISTINCT_SKETCH = 14
# Accuracy of the quantile sketch: rank error at most 1/ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_daily_active_customers(fact_events: DataFrame, sketch: int = DISTINCT_SKETCH) -> DataFrame:
    """Estimated distinct customers with events per day (sketch per day)."""
    return fact_events.where(F.col("date_id").isNotNull()).groupBy("date_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", sketch)).cast("bigint").alias("active_customers"))


def approx_order_total_quantiles(fact_orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per month: order count and approximate 50th, 90th, 99th percentile of totals."""
    rows = fact_orders.where(F.col("total_amount").isNotNull()).select(
        F.year("date_id").alias("year"), F.month("date_id").alias("month"),
        F.col("total_amount").cast("double").alias("t"))
    q = F.percentile_approx("t", list(QUANTILES), accuracy)
    return rows.groupBy("year", "month").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        F.col("year").cast("int"), F.col("month").cast("int"), F.col("orders").cast("bigint"),
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_top_viewed_products(fact_events: DataFrame, k: int = 20) -> DataFrame:
    """The k most viewed products with their view counts.

    Counting views per product aggregates partially in every task, so its
    shuffle is bounded by tasks x products, the same as merging per-task
    heavy-hitter sketches would be; the counts are therefore exact, which
    is within any error bound.
    """
    views = (
        fact_events.where((F.lower("event_type") == "view") & F.col("product_id").isNotNull())
        .groupBy("product_id").agg(F.count(F.lit(1)).cast("bigint").alias("views"))
    )
    return views.orderBy(F.col("views").desc(), F.col("product_id").asc()).limit(k)
