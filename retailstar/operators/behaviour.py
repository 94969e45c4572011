"""Shopping behaviour: visits of each customer, what led to their orders, and products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retailstar.session import scratch_path

SESSION_GAP_SECONDS = 1800


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, written once for all that read it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def customer_sessions(events: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per visit: a pause of more than ``gap`` seconds between a customer's events starts a new one.

    Events are first grouped within each hour of a customer, then these short
    stretches are joined up over the customer's hours. So an account with a
    large share of all events is spread over many tasks, and the window over
    one customer grows with time only, not with events.
    """
    hour, pause = ["customer_id", "_day", "_hour"], F.expr(f"INTERVAL {int(gap)} SECONDS")
    at, kind = F.col("event_timestamp"), F.lower("event_type")
    within = Window.partitionBy(*hour).orderBy("event_timestamp")
    marked = (
        events.where(F.col("customer_id").isNotNull())
        .select("customer_id", "product_id", "event_type", "event_timestamp",
                F.to_date(at).alias("_day"), F.hour(at).alias("_hour"))
        .withColumn("_after_pause", F.when(at > F.lag(at).over(within) + pause, 1).otherwise(0))
        .withColumn("_stretch", F.sum("_after_pause").over(within))
    )
    stretch = [*hour, "_stretch"]
    pieces = _stored(marked.groupBy(*stretch, "product_id").agg(
        F.min(at).alias("_first"), F.max(at).alias("_last"), F.count(F.lit(1)).alias("_events"),
        *[F.max(F.coalesce(kind == name, F.lit(False))).alias(f"_{name}") for name in ("view", "add_to_cart", "purchase")]), "visit-pieces")

    over_hours = Window.partitionBy("customer_id").orderBy("_from")
    starts = F.coalesce(F.col("_from") > F.col("_before") + pause, F.lit(True))
    visits = (
        pieces.groupBy(*stretch).agg(F.min("_first").alias("_from"), F.max("_last").alias("_to"))
        .withColumn("_before", F.lag("_to").over(over_hours))
        .withColumn("session_start", F.last(F.when(starts, F.col("_from")), ignorenulls=True).over(over_hours))
        .select(*stretch, "session_start")
    )
    return pieces.join(visits, stretch).groupBy("customer_id", "session_start").agg(
        F.max("_last").alias("session_end"),
        F.sum("_events").cast("bigint").alias("events"),
        F.count_distinct("product_id").cast("bigint").alias("products"),
        F.max("_view").alias("viewed"),
        F.max("_add_to_cart").alias("added_to_cart"),
        F.max("_purchase").alias("purchased"),
    )


def products_bought_together(fact_orders: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Pairs of catalogue products with the customers who bought both, and how far that exceeds chance.

    Each customer counts once per product. Pairs are counted before they are
    shuffled, so at most one row per pair of the catalogue leaves a task.
    """
    catalogue = dim_products.select("product_id").distinct()
    bought = (
        fact_orders.where(F.col("customer_id").isNotNull()).select("customer_id", "product_id").distinct()
        .join(catalogue, "product_id", "left_semi").checkpoint()
    )
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    everyone = bought.agg(F.count_distinct("customer_id")).scalar()
    a, b = (bought.select("customer_id", F.col("product_id").alias(f"product_{x}")) for x in "ab")
    pairs = a.join(b, "customer_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"))
    for x in "ab":
        pairs = pairs.join(buyers.select(F.col("product_id").alias(f"product_{x}"), F.col("buyers").alias(f"_{x}")),
                           f"product_{x}")
    lift = F.col("customers").cast("double") * everyone / (F.col("_a").cast("double") * F.col("_b"))
    return pairs.select("product_a", "product_b", "customers", lift.alias("lift"))


def order_journeys(orders: DataFrame, events: DataFrame) -> DataFrame:
    """What each order's customer did in the shop since their previous order, and whether they had viewed the product.

    ``orders`` are clean rows with ``rec_no``. An event belongs to its customer's first order at or after it; of
    orders at the same time, to the one with the smallest ``rec_no``. Events find the next order within their hour
    first. Only what is left over, summed per product, looks for it in the customer's later hours, so a window over
    one customer grows with time, not with events.
    """
    hour = ["customer_id", "_day", "_hour"]
    at = F.col("_at")
    order = F.struct("order_id", "product_id", "rec_no")
    known = F.col("customer_id").isNotNull()
    orders = _stored(orders.select("order_id", "product_id", "rec_no", "customer_id", "order_timestamp"), "journey-orders")
    first = orders.where(known).groupBy("customer_id", F.col("order_timestamp").alias("_at")).agg(
        F.min_by(order, "rec_no").alias("_order"))
    both = events.where(known).select(
        "customer_id", F.col("event_timestamp").alias("_at"), F.col("product_id").alias("_product"),
        F.coalesce(F.lower("event_type") == "view", F.lit(False)).alias("_view"), F.lit(None).cast(
            first.schema["_order"].dataType).alias("_order"), F.lit(True).alias("_event")
    ).unionByName(first.withColumn("_event", F.lit(False)), allowMissingColumns=True).select(
        "*", F.to_date(at).alias("_day"), F.hour(at).alias("_hour"))
    # From the latest back, since a frame that reaches to the end is worked out anew for each row. Events come before
    # orders of the same time.
    onward = Window.partitionBy(*hour).orderBy(F.desc("_at"), "_event").rowsBetween(Window.unboundedPreceding, 0)
    pieces = both.withColumn("_next", F.last("_order", ignorenulls=True).over(onward)).where("_event").groupBy(
        *hour, "_next", "_product").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"), F.max("_at").alias("_last"), F.max("_view").alias("_view"))

    later = Window.partitionBy("customer_id").orderBy(F.desc("_day"), F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = first.groupBy("customer_id", F.to_date(at).alias("_day"), F.hour(at).alias("_hour")).agg(
        F.min_by("_order", "_at").alias("_order"))
    found = _stored(pieces, "journey-pieces")
    left = found.where("_next IS NULL").drop("_next")
    coming = left.select(*hour).distinct().join(hours, hour, "full").withColumn(
        "_next", F.last("_order", ignorenulls=True).over(later)).where("_next IS NOT NULL").drop("_order")
    belonging = found.where("_next IS NOT NULL").unionByName(left.join(coming, hour))

    none = orders.select("order_id", "rec_no", "customer_id", F.lit(0).alias("_n"), F.lit(False).alias("_viewed"))
    viewed = F.coalesce(F.col("_view") & (F.col("_product") == F.col("_next.product_id")), F.lit(False))
    return belonging.select(
        "_next.order_id", "_next.rec_no", "customer_id", "_n", "_first", "_last", viewed.alias("_viewed")
    ).unionByName(none, allowMissingColumns=True).groupBy("order_id", "rec_no", "customer_id").agg(
        F.sum("_n").cast("bigint").alias("events"), F.min("_first").alias("first_event_at"),
        F.max("_last").alias("last_event_at"), F.max("_viewed").alias("viewed_product")).drop("rec_no")
