"""Forecast of how many orders each customer will place."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.session import scratch_path

CUTOFF, DAYS = date(2025, 7, 1), 180
FEATURES = ["_orders", "_recent_orders", "_events", "_recent_events"]
# A forecast is at least this, and at most this many times the customer's busiest past rate.
LEAST, MOST = 1e-4, 4.0


def _counts(facts: DataFrame, columns: dict[str, Column]) -> DataFrame:
    return facts.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        *[F.count_if(condition).alias(name) for name, condition in columns.items()])


def _between(start: date, end: date) -> Column:
    return (F.col("date_id") >= F.lit(start)) & (F.col("date_id") < F.lit(end))


def history(customers: DataFrame, orders: DataFrame, events: DataFrame, first_day: date, at: date, days: int) -> DataFrame:
    """What was known of each customer on the day ``at``, and ``actual_orders`` in the ``days`` from then on.

    Orders and events before that day are counted in all and over the last ``days``. Full counts are scaled to
    ``days``, so that customers of different days compare. Features are logarithms, for rates that multiply.
    """
    recent, end = at - timedelta(days), at + timedelta(days)
    span = max(1, (at - first_day).days) / days
    known = customers.where(F.col("created_at").isNull() | (F.col("created_at") < F.lit(at))).select("customer_id")
    ordered = _counts(orders, {"_orders": F.col("date_id") < F.lit(at), "_recent_orders": _between(recent, at),
                               "actual_orders": _between(at, end)})
    seen = _counts(events, {"_events": F.col("date_id") < F.lit(at), "_recent_events": _between(recent, at)})
    counts = known.join(ordered, "customer_id", "left").join(seen, "customer_id", "left").na.fill(0)
    scale = {"_orders": span, "_recent_orders": 1.0, "_events": span, "_recent_events": 1.0}
    busiest = F.greatest(F.col("_orders") / span, F.col("_recent_orders").cast("double"), F.lit(1.0))
    return counts.select("customer_id", "actual_orders", busiest.alias("_busiest"),
                         *[F.log(F.col(name) / scale[name] + 0.25).alias(name) for name in FEATURES])


def forecast_orders(customers: DataFrame, orders: DataFrame, events: DataFrame, cutoff: date = CUTOFF,
                    days: int = DAYS) -> DataFrame:
    """``expected_orders`` of each customer in the ``days`` from ``cutoff``, beside the ``actual_orders``.

    A Poisson regression learns from the last ``days`` before the cutoff how orders follow from what came before
    them, and is applied to what is known at the cutoff. Nothing dated later enters a forecast. Without any order to
    learn from, every forecast is the least one. Orders and events are counted per customer where they are read.
    """
    spark, before = orders.sparkSession, F.col("date_id") < F.lit(cutoff)
    # Both are read for the past, for the present and for the first day.
    dated = scratch_path(spark, "dated-facts")
    for name, facts in (("orders", orders), ("events", events)):
        facts.select("customer_id", "date_id").write.parquet(f"{dated}/{name}")
    orders, events = spark.read.parquet(f"{dated}/orders"), spark.read.parquet(f"{dated}/events")
    learnt_from = cutoff - timedelta(days)
    first_day = orders.where(before).agg(F.min("date_id")).first()[0] or learnt_from
    path = scratch_path(spark, "order-history")
    history(customers, orders.where(before), events.where(before), first_day, learnt_from, days).write.parquet(path)
    past = spark.read.parquet(path)
    now = history(customers, orders, events, first_day, cutoff, days)
    if past.where("actual_orders > 0").isEmpty():
        return now.select("customer_id", F.lit(LEAST).alias("expected_orders"), "actual_orders")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    model = GeneralizedLinearRegression(family="poisson", link="log", regParam=1e-3, featuresCol="_features",
                                        labelCol="actual_orders", predictionCol="_expected").fit(assembler.transform(past))
    bounded = F.least(F.greatest("_expected", F.lit(LEAST)), MOST * F.col("_busiest"))
    return model.transform(assembler.transform(now)).select("customer_id", bounded.alias("expected_orders"), "actual_orders")
