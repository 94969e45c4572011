"""Reports over the star schema.

Every report aggregates a fact before joining it to a dimension (valid
because dimension keys are unique, which the load checks), so a customer or
product holding a large share of the facts is pre-aggregated map-side and
never meets a join as one hot key. Money is summed as decimals and rounded
half away from zero after the sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.functions.calendar import round_money


def _money_sum(c: str = "total_amount") -> F.Column:
    return F.sum(F.col(c))


def top_customers(fact_orders: DataFrame, dim_customers: DataFrame, k: int = 10) -> DataFrame:
    """Customers with the highest rounded total order value (NULL totals first)."""
    spend = fact_orders.groupBy("customer_id").agg(_money_sum().alias("_sum"))
    joined = spend.join(dim_customers.select("customer_id", "full_name"), "customer_id", "inner")
    return (
        joined.select("customer_id", "full_name", round_money(F.col("_sum")).alias("total_spent"))
        .orderBy(F.col("total_spent").desc_nulls_first(), F.col("customer_id").asc())
        .limit(k)
    )


def _orders_by_date(fact_orders: DataFrame) -> DataFrame:
    return fact_orders.groupBy("date_id").agg(
        F.count(F.lit(1)).alias("_orders"), _money_sum().alias("_sum"))


def revenue_by_month(fact_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly revenue over all clean orders, in calendar order."""
    daily = _orders_by_date(fact_orders).join(dim_date, "date_id", "inner")
    return (
        daily.groupBy("year", "month", "month_name")
        .agg(round_money(F.sum("_sum")).alias("revenue"))
        .select(F.col("year").cast("int"), F.col("month").cast("int"), "month_name", "revenue")
        .orderBy("year", "month")
    )


def daily_revenue(fact_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue and order count per calendar day with its weekday."""
    daily = _orders_by_date(fact_orders).join(dim_date.select("date_id", "weekday"), "date_id", "inner")
    return daily.select(
        "date_id",
        F.col("weekday").cast("int"),
        F.col("_orders").cast("bigint").alias("orders"),
        round_money(F.col("_sum")).alias("revenue"),
    ).orderBy("date_id")


def popular_products(fact_orders: DataFrame, dim_products: DataFrame, k: int = 10) -> DataFrame:
    """Products ordered most often, with order count and rounded revenue."""
    per = fact_orders.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("order_count"), _money_sum().alias("_sum"))
    joined = per.join(dim_products.select("product_id", "product_name", "category"), "product_id")
    return (
        joined.select(
            "product_id", "product_name", "category",
            F.col("order_count").cast("bigint"),
            round_money(F.col("_sum")).alias("total_revenue"),
        )
        .orderBy(F.col("order_count").desc(), F.col("product_id").asc())
        .limit(k)
    )


def top_buyers(dim_customers: DataFrame, fact_orders: DataFrame, fact_events: DataFrame,
               k: int = 5, fanout: bool = True) -> DataFrame:
    """Top buyers with the date of their last event.

    With ``fanout`` (the warehouse's historical definition) ``total_orders``
    is the row count of joining a customer's orders with their events,
    orders kept without events: orders x max(1, events). It is computed
    from per-customer counts, never by building the join. Without
    ``fanout`` it is the number of orders.
    """
    orders = fact_orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_orders"))
    events = fact_events.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_events"), F.max("date_id").alias("last_activity"))
    base = dim_customers.select("customer_id", "full_name").join(orders, "customer_id", "inner")
    joined = base.join(events, "customer_id", "left")
    total = F.col("_orders")
    if fanout:
        total = total * F.greatest(F.coalesce(F.col("_events"), F.lit(0)), F.lit(1))
    return (
        joined.select("customer_id", "full_name", total.cast("bigint").alias("total_orders"),
                      "last_activity")
        .orderBy(F.col("total_orders").desc(), F.col("customer_id").asc())
        .limit(k)
    )


def _ordering_customers(fact_orders: DataFrame) -> DataFrame:
    # distinct() aggregates partially per map task, so a customer with many
    # orders contributes one row per task to the shuffle.
    return fact_orders.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()


def customers_without_orders(dim_customers: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Customers with no order in the fact table, newest sign-ups first."""
    return (
        dim_customers.join(_ordering_customers(fact_orders), "customer_id", "left_anti")
        .select("customer_id", "full_name", "email", "created_at")
        .orderBy(F.col("created_at").desc_nulls_first(), F.col("customer_id").asc())
    )


def count_customers_without_orders(dim_customers: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """One row: the number of customers without any order."""
    missing = dim_customers.join(_ordering_customers(fact_orders), "customer_id", "left_anti")
    return missing.agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def count_ordering_customers(fact_orders: DataFrame) -> DataFrame:
    """One row: distinct non-NULL customer ids with at least one clean order."""
    return fact_orders.agg(F.count_distinct("customer_id").cast("bigint").alias("customers"))


def revenue_by_category_month(fact_orders: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Monthly revenue per product category over orders of catalogue products."""
    per = (
        fact_orders.withColumns({"year": F.year("date_id"), "month": F.month("date_id")})
        .groupBy("product_id", "year", "month")
        .agg(F.count(F.lit(1)).alias("_orders"), _money_sum().alias("_sum"))
    )
    joined = per.join(dim_products.select("product_id", "category"), "product_id", "inner")
    return (
        joined.groupBy("year", "month", "category")
        .agg(F.sum("_orders").cast("bigint").alias("orders"), round_money(F.sum("_sum")).alias("revenue"))
        .select(F.col("year").cast("int"), F.col("month").cast("int"), "category", "orders", "revenue")
    )


def revenue_by_status_currency(fact_orders: DataFrame) -> DataFrame:
    """Orders, units and revenue per exact (status, currency) pair."""
    return fact_orders.groupBy("status", "currency").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        round_money(_money_sum()).alias("revenue"),
    )


def payment_method_mix(fact_payments: DataFrame) -> DataFrame:
    """Payment count and rounded amount per payment method as stored."""
    return fact_payments.groupBy("payment_method").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        round_money(_money_sum("amount")).alias("amount"),
    )


def order_payment_balance(fact_orders: DataFrame, fact_payments: DataFrame) -> DataFrame:
    """Each clean order with its total, the amount paid against it and the balance."""
    paid = fact_payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_paid"))
    joined = fact_orders.select("order_id", "total_amount").join(paid, "order_id", "left")
    paid_amount = F.coalesce(F.col("_paid"), F.lit(0)).cast("decimal(38,4)")
    return joined.select(
        "order_id",
        F.col("total_amount").cast("decimal(29,4)").alias("order_total"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("payments"),
        paid_amount.alias("paid"),
        (F.col("total_amount") - paid_amount).cast("decimal(38,4)").alias("balance"),
    )


def customer_activity_summary(dim_customers: DataFrame, fact_orders: DataFrame,
                              fact_events: DataFrame) -> DataFrame:
    """One activity line per known customer: orders, spend, events, dates."""
    orders = fact_orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"), _money_sum().alias("_sum"),
        F.min("date_id").alias("first_order_date"), F.max("date_id").alias("last_order_date"))
    events = fact_events.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_events"), F.max("date_id").alias("last_event_date"))
    joined = (
        dim_customers.select("customer_id")
        .join(orders, "customer_id", "left")
        .join(events, "customer_id", "left")
    )
    return joined.select(
        "customer_id",
        F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("orders"),
        round_money(F.col("_sum")).alias("total_spent"),
        "first_order_date",
        "last_order_date",
        F.coalesce(F.col("_events"), F.lit(0)).cast("bigint").alias("events"),
        "last_event_date",
    )


def customers_with_events(dim_customers: DataFrame, fact_events: DataFrame) -> DataFrame:
    """Every customer record with the number and last day of the customer's events."""
    events = fact_events.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_events"), F.max("date_id").alias("last_event_date"))
    return dim_customers.join(events, "customer_id", "left").select(
        *dim_customers.columns, F.coalesce("_events", F.lit(0)).cast("bigint").alias("events"), "last_event_date")


def daily_event_counts(fact_events: DataFrame) -> DataFrame:
    """Events and distinct customers per day and event type."""
    return fact_events.groupBy("date_id", "event_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
    )


def product_view_to_order(dim_products: DataFrame, fact_orders: DataFrame,
                          fact_events: DataFrame) -> DataFrame:
    """Per catalogue product: viewers, buyers, customers who did both."""
    viewed = (
        fact_events.where(F.lower("event_type") == "view")
        .where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .select("product_id", "customer_id").distinct()
        .withColumn("_viewed", F.lit(1))
    )
    bought = (
        fact_orders.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .select("product_id", "customer_id").distinct()
        .withColumn("_bought", F.lit(1))
    )
    pairs = viewed.join(bought, ["product_id", "customer_id"], "full")
    per = pairs.groupBy("product_id").agg(
        F.count("_viewed").alias("_viewers"),
        F.count("_bought").alias("_buyers"),
        F.count(F.when(F.col("_viewed").isNotNull() & F.col("_bought").isNotNull(), 1)).alias("_both"),
    )
    joined = dim_products.select("product_id").join(per, "product_id", "left")
    viewers = F.coalesce(F.col("_viewers"), F.lit(0))
    both = F.coalesce(F.col("_both"), F.lit(0))
    return joined.select(
        "product_id",
        viewers.cast("bigint").alias("viewers"),
        F.coalesce(F.col("_buyers"), F.lit(0)).cast("bigint").alias("buyers"),
        both.cast("bigint").alias("both"),
        F.when(viewers > 0, both.cast("double") / viewers.cast("double")).alias("view_to_order"),
    )


def monthly_active_customers(fact_orders: DataFrame, fact_events: DataFrame) -> DataFrame:
    """Distinct customers per month ordering, browsing, or either."""
    def monthly(df: DataFrame, flag: str) -> DataFrame:
        return (
            df.where(F.col("customer_id").isNotNull() & F.col("date_id").isNotNull())
            .select(F.year("date_id").alias("year"), F.month("date_id").alias("month"), "customer_id")
            .distinct()
            .withColumn(flag, F.lit(1))
        )

    both = monthly(fact_orders, "_o").join(monthly(fact_events, "_e"), ["year", "month", "customer_id"], "full")
    months = (
        fact_orders.select(F.year("date_id").alias("year"), F.month("date_id").alias("month"))
        .unionByName(fact_events.select(F.year("date_id").alias("year"), F.month("date_id").alias("month")))
        .where(F.col("year").isNotNull())
        .distinct()
    )
    counts = both.groupBy("year", "month").agg(
        F.count("_o").alias("_ordering"), F.count("_e").alias("_browsing"), F.count(F.lit(1)).alias("_active"))
    return months.join(counts, ["year", "month"], "left").select(
        F.col("year").cast("int"), F.col("month").cast("int"),
        F.coalesce(F.col("_ordering"), F.lit(0)).cast("bigint").alias("ordering"),
        F.coalesce(F.col("_browsing"), F.lit(0)).cast("bigint").alias("browsing"),
        F.coalesce(F.col("_active"), F.lit(0)).cast("bigint").alias("active"),
    )


def signup_cohort_conversion(dim_customers: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Per sign-up month: customers, customers with an order, their orders."""
    per = fact_orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_orders"))
    joined = dim_customers.select(
        "customer_id", F.year("created_at").alias("year"), F.month("created_at").alias("month")
    ).join(per, "customer_id", "left")
    return joined.groupBy("year", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count("_orders").cast("bigint").alias("ordering"),
        F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint").alias("orders"),
    ).select(F.col("year").cast("int"), F.col("month").cast("int"), "customers", "ordering", "orders")


# (fact table, key column, parent table, parent key) for each foreign key.
FOREIGN_KEYS = (
    ("fact_orders", "customer_id", "dim_customers", "customer_id"),
    ("fact_orders", "product_id", "dim_products", "product_id"),
    ("fact_payments", "order_id", "fact_orders", "order_id"),
    ("fact_events", "customer_id", "dim_customers", "customer_id"),
    ("fact_events", "product_id", "dim_products", "product_id"),
)


def orphan_keys_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per fact and foreign key: rows, NULL keys and keys without a parent.

    Fact keys are first reduced to (key, rows) by a partial aggregation, so
    the anti join sees each distinct key once, whatever its frequency.
    """
    parts = []
    for fact, col, parent, pkey in FOREIGN_KEYS:
        keys = tables[fact].groupBy(F.col(col).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        parents = (
            tables[parent].select(F.col(pkey).alias("_k")).where(F.col("_k").isNotNull())
            .distinct().withColumn("_found", F.lit(True))
        )
        matched = keys.join(parents, "_k", "left")
        totals = matched.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).alias("null_keys"),
            F.coalesce(F.sum(F.when(F.col("_k").isNotNull() & F.col("_found").isNull(), F.col("_n"))),
                       F.lit(0)).alias("orphan_rows"),
        )
        parts.append(
            totals.select(
                F.lit(fact).alias("fact_table"),
                F.lit(col).alias("key_column"),
                F.col("rows").cast("bigint"),
                F.col("null_keys").cast("bigint"),
                F.col("orphan_rows").cast("bigint"),
                F.when(F.col("rows") > 0, F.col("orphan_rows") / F.col("rows")).otherwise(F.lit(0.0))
                .cast("double").alias("orphan_share"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unpaid_orders_by_month(fact_orders: DataFrame, fact_payments: DataFrame) -> DataFrame:
    """Per order month: clean orders with no payment at all, and their rounded total."""
    paid = fact_payments.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    unpaid = fact_orders.join(paid, "order_id", "left_anti")
    return unpaid.groupBy(F.year("date_id").alias("year"), F.month("date_id").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        round_money(_money_sum()).alias("amount"),
    ).select(F.col("year").cast("int"), F.col("month").cast("int"), "orders", "amount")


def repeat_buyers_by_month(fact_orders: DataFrame) -> DataFrame:
    """Per month: ordering customers, and how many of them first ordered in an earlier month.

    Each customer's first order month comes from one aggregation, so a
    customer with a very large share of orders is combined map-side rather
    than ordered inside one window.
    """
    monthly = (
        fact_orders.where(F.col("customer_id").isNotNull())
        .select("customer_id", F.trunc("date_id", "month").alias("m")).distinct()
    )
    first = monthly.groupBy("customer_id").agg(F.min("m").alias("first_m"))
    joined = monthly.join(first, "customer_id")
    return joined.groupBy("m").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count(F.when(F.col("first_m") < F.col("m"), 1)).cast("bigint").alias("repeat_customers"),
    ).select(F.year("m").cast("int").alias("year"), F.month("m").cast("int").alias("month"),
             "customers", "repeat_customers")
