"""Cleaning, warehouse and report jobs over the landed source tables.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the
``shop_*`` Parquet tables, and returns a lazy DataFrame. The plan starts at
the Parquet scans, so column pruning reaches the files and nothing is
collected before the caller acts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.operators import behaviour, cleaning, forecast, history, recommend, reports, warehouse
from retailstar.operators.rules import clean_records, kept_rows, tag_records
from retailstar.session import checkpoint_dir, scratch_path, ship_package
from retailstar.sinks.files import write_reject_csv, write_table
from retailstar.sinks.jdbc import CONNECTIONS
from retailstar.sources.tables import read_source, read_sources, read_table

ORDER = "rec_no"


def tagged_sources(spark: SparkSession, data_dir: str, specs=None,
                   passthrough: dict[str, tuple[str, ...]] | None = None) -> dict[str, DataFrame]:
    """Every source record tagged with its cleaning outcome."""
    return cleaning.tag_all(read_sources(spark, data_dir), specs, ORDER, passthrough)


def clean_tables(spark: SparkSession, data_dir: str, keep_internal: bool = False) -> dict[str, DataFrame]:
    """The five clean tables (with ``_bad``/``record_id`` when ``keep_internal``)."""
    specs = cleaning.default_specs()
    return {
        name: clean_records(df, specs[name], ORDER, internal=keep_internal)
        for name, df in read_sources(spark, data_dir).items()
    }


def warehouse_tables(spark: SparkSession, data_dir: str, keep_internal: bool = False) -> dict[str, DataFrame]:
    """The six star-schema tables built from the landed tables.

    The clean sources are stored first, so that each is cleaned once however often the tables are read.
    """
    folder = scratch_path(spark, "clean")
    stored = {}
    for name, df in clean_tables(spark, data_dir, keep_internal).items():
        write_table(df, f"{folder}/{name}")
        stored[name] = spark.read.parquet(f"{folder}/{name}")
    return warehouse.build_tables(stored, keep_internal)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    specs = cleaning.default_specs()
    builders = {
        "dim_customers": lambda: warehouse.dim_customers(_clean(spark, data_dir, "customers", specs)),
        "dim_products": lambda: warehouse.dim_products(_clean(spark, data_dir, "products", specs)),
        "fact_orders": lambda: warehouse.fact_orders(_clean(spark, data_dir, "orders", specs)),
        "fact_payments": lambda: warehouse.fact_payments(_clean(spark, data_dir, "payments", specs)),
        "fact_events": lambda: warehouse.fact_events(_clean(spark, data_dir, "events", specs)),
        "dim_date": lambda: warehouse.dim_date(
            _clean(spark, data_dir, "orders", specs),
            _clean(spark, data_dir, "payments", specs),
            _clean(spark, data_dir, "events", specs),
        ),
    }
    return builders[name]()


def _clean(spark: SparkSession, data_dir: str, source: str, specs) -> DataFrame:
    return clean_records(read_source(spark, data_dir, source), specs[source], ORDER)


# Cleaning ---------------------------------------------------------------

def _clean_and_log(spark: SparkSession, data_dir: str, spec: cleaning.CleaningSpec, log_dir: str | None) -> DataFrame:
    """Tag a source's records once, write its reject log from them, and return the kept ones."""
    tagged = stored_tags(spark, {spec.source: read_source(spark, data_dir, spec.source)}, {spec.source: spec})
    _write_log(spark, cleaning.reject_log(tagged, {spec.source: spec}), log_dir, spec.source)
    return kept_rows(tagged[spec.source], spec)


def stored_tags(spark: SparkSession, raw: dict[str, DataFrame], specs: dict[str, cleaning.CleaningSpec],
                passthrough: dict[str, tuple[str, ...]] | None = None) -> dict[str, DataFrame]:
    """Tagged records of each source, written to a new shared folder and read back."""
    out = {}
    for name, df in cleaning.tag_all(raw, specs, ORDER, passthrough).items():
        path = scratch_path(spark, f"tagged-{name}")
        write_table(df, path)
        out[name] = spark.read.parquet(path)
    return out


def _write_log(spark: SparkSession, rejects: DataFrame, log_dir: str | None, name: str) -> None:
    write_reject_csv(rejects, log_dir or reject_log_path(spark, name))


def reject_log_path(spark: SparkSession, name: str) -> str:
    """Where a job leaves its reject log unless told otherwise; each run replaces the one before."""
    return f"{checkpoint_dir(spark).rstrip('/')}/reject_log/{name}"


def clean_customers(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Clean customers: first customer per normalised email (NULL emails as one)."""
    return _clean_and_log(spark, data_dir, cleaning.customers_spec(), log_dir)


def clean_customers_nulls_distinct(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Clean customers, keeping every customer without an email."""
    return _clean_and_log(spark, data_dir, cleaning.customers_spec(nulls_equal=False), log_dir)


def clean_orders(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Clean orders."""
    return _clean_and_log(spark, data_dir, cleaning.orders_spec(), log_dir)


def clean_products(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Clean products, reading is_active by truthiness."""
    return _clean_and_log(spark, data_dir, cleaning.products_spec(), log_dir)


def clean_products_locale(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Clean products, reading is_active as a localised boolean."""
    return _clean_and_log(spark, data_dir, cleaning.products_spec("locale"), log_dir)


def clean_payments(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Clean payments."""
    return _clean_and_log(spark, data_dir, cleaning.payments_spec(), log_dir)


def clean_events(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Clean events."""
    return _clean_and_log(spark, data_dir, cleaning.events_spec(), log_dir)


def _rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    specs = cleaning.default_specs()
    return cleaning.reject_log(tagged_sources(spark, data_dir, specs), specs)


def reject_log(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Every rejected record of the five cleaners, logged and silent; the logged ones also go to the CSV log."""
    specs = cleaning.default_specs()
    path = scratch_path(spark, "rejects")
    write_table(cleaning.reject_log(tagged_sources(spark, data_dir, specs), specs), path)
    stored = spark.read.parquet(path)
    _write_log(spark, stored, log_dir, "all")
    return stored


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per source and rule."""
    return _rejects(spark, data_dir).groupBy("source", "reason_code", "logged").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"))


def reject_rate_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: records, logged and silent rejects, reject share."""
    specs = cleaning.default_specs()
    tagged = tagged_sources(spark, data_dir, specs, {s: ("src_file",) for s in cleaning.SOURCES})
    parts = [
        df.select(F.lit(name).alias("source"), "src_file", "logged") for name, df in tagged.items()
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    per = rows.groupBy("source", "src_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count(F.when(F.col("logged"), 1)).cast("bigint").alias("logged"),
        F.count(F.when(~F.col("logged"), 1)).cast("bigint").alias("silent"),
    )
    return per.withColumn(
        "reject_share", ((F.col("logged") + F.col("silent")) / F.col("records")).cast("double"))


# Warehouse --------------------------------------------------------------

def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension."""
    return _table(spark, data_dir, "dim_customers")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension."""
    return _table(spark, data_dir, "dim_products")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse date dimension."""
    return _table(spark, data_dir, "dim_date")


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order fact."""
    return _table(spark, data_dir, "fact_orders")


def fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment fact."""
    return _table(spark, data_dir, "fact_payments")


def fact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event fact."""
    return _table(spark, data_dir, "fact_events")


def warehouse_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and type violations of the six tables about to be loaded."""
    return warehouse.key_violations(warehouse_tables(spark, data_dir, keep_internal=True))


def orphan_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan foreign keys per fact and key column."""
    return reports.orphan_keys_report(warehouse_tables(spark, data_dir))


# Reports ----------------------------------------------------------------

def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top customers by rounded total order value."""
    return reports.top_customers(_table(spark, data_dir, "fact_orders"),
                                 _table(spark, data_dir, "dim_customers"), k)


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue over all clean orders."""
    return reports.revenue_by_month(_table(spark, data_dir, "fact_orders"),
                                    _table(spark, data_dir, "dim_date"))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and orders per day with weekday."""
    return reports.daily_revenue(_table(spark, data_dir, "fact_orders"),
                                 _table(spark, data_dir, "dim_date"))


def popular_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Most often ordered catalogue products."""
    return reports.popular_products(_table(spark, data_dir, "fact_orders"),
                                    _table(spark, data_dir, "dim_products"), k)


def top_buyers_last_activity(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top buyers by joined order-event rows, with last event date."""
    return reports.top_buyers(_table(spark, data_dir, "dim_customers"),
                              _table(spark, data_dir, "fact_orders"),
                              _table(spark, data_dir, "fact_events"), k, fanout=True)


def top_buyers_true_orders(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top buyers by their number of orders, with last event date."""
    return reports.top_buyers(_table(spark, data_dir, "dim_customers"),
                              _table(spark, data_dir, "fact_orders"),
                              _table(spark, data_dir, "fact_events"), k, fanout=False)


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers without orders, newest first."""
    return reports.customers_without_orders(_table(spark, data_dir, "dim_customers"),
                                            _table(spark, data_dir, "fact_orders"))


def count_customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of customers without orders."""
    return reports.count_customers_without_orders(_table(spark, data_dir, "dim_customers"),
                                                  _table(spark, data_dir, "fact_orders"))


def count_ordering_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer ids with at least one clean order."""
    return reports.count_ordering_customers(_table(spark, data_dir, "fact_orders"))


def revenue_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per product category."""
    return reports.revenue_by_category_month(_table(spark, data_dir, "fact_orders"),
                                             _table(spark, data_dir, "dim_products"))


def revenue_by_status_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per order status and currency."""
    return reports.revenue_by_status_currency(_table(spark, data_dir, "fact_orders"))


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per method."""
    return reports.payment_method_mix(_table(spark, data_dir, "fact_payments"))


def order_payment_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid amount and open balance per order."""
    return reports.order_payment_balance(_table(spark, data_dir, "fact_orders"),
                                         _table(spark, data_dir, "fact_payments"))


def customer_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity line per known customer."""
    return reports.customer_activity_summary(_table(spark, data_dir, "dim_customers"),
                                             _table(spark, data_dir, "fact_orders"),
                                             _table(spark, data_dir, "fact_events"))


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct customers per day and type."""
    return reports.daily_event_counts(_table(spark, data_dir, "fact_events"))


def product_view_to_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers, buyers and both per catalogue product."""
    return reports.product_view_to_order(_table(spark, data_dir, "dim_products"),
                                         _table(spark, data_dir, "fact_orders"),
                                         _table(spark, data_dir, "fact_events"))


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ordering, browsing and active customers."""
    return reports.monthly_active_customers(_table(spark, data_dir, "fact_orders"),
                                            _table(spark, data_dir, "fact_events"))


def signup_cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-up cohorts and their conversion to ordering."""
    return reports.signup_cohort_conversion(_table(spark, data_dir, "dim_customers"),
                                            _table(spark, data_dir, "fact_orders"))


# Data quality -------------------------------------------------------------

def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, null tokens, padded and distinct values of every source column."""
    from retailstar.operators.quality import profile_columns
    from retailstar.sources.tables import SOURCE_TABLES

    tables = {SOURCE_TABLES[s]: df for s, df in read_sources(spark, data_dir).items()}
    return profile_columns(tables)


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records repeating the id of an earlier record of the same source."""
    from retailstar.operators.quality import duplicate_records as dups

    return dups(read_sources(spark, data_dir))


def email_collision_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised emails shared by several customer ids."""
    from retailstar.operators.quality import email_collision_groups as groups

    return groups(read_source(spark, data_dir, "customers"))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids linked, directly or transitively, by a shared email or phone."""
    from retailstar.functions.parse import parse_integer
    from retailstar.functions.text import apply_null_tokens, normalize_email, normalize_phone
    from retailstar.operators.graph import connected_components, star_edges
    from retailstar.session import checkpoint_dir

    checkpoint_dir(spark)
    rec = read_source(spark, data_dir, "customers").select(
        parse_integer(apply_null_tokens("customer_id")).alias("id"),
        normalize_email(apply_null_tokens("email")).alias("email"),
        normalize_phone(apply_null_tokens("phone")).alias("phone"),
    ).where(F.col("id").isNotNull())
    members = rec.where(F.col("email").isNotNull() & (F.col("email") != "")).select(
        F.concat(F.lit("e:"), "email").alias("item"), F.col("id").alias("member")
    ).unionByName(
        rec.where(F.col("phone").isNotNull() & (F.col("phone") != "UNKNOWN")).select(
            F.concat(F.lit("p:"), "phone").alias("item"), F.col("id").alias("member"))
    )
    comp = connected_components(rec.select("id"), star_edges(members))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("customer_id"), F.col("component").alias("group_id"),
        F.col("group_size").cast("bigint"))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: valid event records, those over a day late, worst delay."""
    from retailstar.functions.parse import parse_timestamp
    from retailstar.functions.text import apply_null_tokens

    ev = read_source(spark, data_dir, "events").select(
        "arrived_at",
        parse_timestamp(apply_null_tokens("event_timestamp"), cleaning.EVENT_TIME_FORMAT).alias("ts"),
        apply_null_tokens("customer_id").alias("customer_id"),
    ).where(F.col("ts").isNotNull() & F.col("customer_id").isNotNull())
    delay = F.timestamp_diff("SECOND", F.col("ts"), F.col("arrived_at"))
    return ev.groupBy(F.to_date("arrived_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count(F.when(F.col("arrived_at") > F.col("ts") + F.expr("INTERVAL 86400 SECONDS"), 1)).cast("bigint").alias("late_records"),
        F.max(delay).cast("bigint").alias("max_delay_seconds"),
    )


# Approximate reports ------------------------------------------------------

def approx_daily_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active customers per day."""
    from retailstar.operators import approx

    return approx.approx_daily_active_customers(_table(spark, data_dir, "fact_events"))


def approx_order_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate monthly percentiles of order totals."""
    from retailstar.operators import approx

    return approx.approx_order_total_quantiles(_table(spark, data_dir, "fact_orders"))


def approx_top_viewed_products(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Most viewed products with view counts."""
    from retailstar.operators import approx

    return approx.approx_top_viewed_products(_table(spark, data_dir, "fact_events"), k)


# Incremental merges -------------------------------------------------------

def upsert_orders_by_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Order fact built by merging the landed order files one at a time."""
    import os

    from retailstar.plans.upsert import upsert_orders_by_file as merge

    out_dir = out_dir or scratch_path(spark, "orders-upsert")
    return merge(spark, read_source(spark, data_dir, "orders"), os.path.join(out_dir, "fact_orders"),
                 os.path.join(out_dir, "rejects"))


def upsert_customers_by_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customer dimension built by merging the landed customer files one at a time."""
    import os

    from retailstar.plans.upsert import upsert_customers_by_file as merge

    out_dir = out_dir or scratch_path(spark, "customers-upsert")
    return merge(spark, read_source(spark, data_dir, "customers"), os.path.join(out_dir, "dim_customers"),
                 os.path.join(out_dir, "rejects"))


# Variants and outside systems ----------------------------------------------

def clean_with_inferred_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customers, payments and events with each date format guessed from its first value.

    One row per date column: the first value, the format inferred from it
    (``mixed`` when none fits, in which case each value is parsed on its
    own), records in, records kept, and kept records whose date parsed.
    """
    from retailstar.operators.date_inference import first_value, infer_format

    columns = (("customers", "created_at"), ("payments", "payment_timestamp"), ("events", "event_timestamp"))
    makers = {
        "customers": lambda f: cleaning.customers_spec(date_format=f),
        "payments": lambda f: cleaning.payments_spec(time_format=f),
        "events": lambda f: cleaning.events_spec(time_format=f),
    }
    parts = []
    for source, column in columns:
        raw = read_source(spark, data_dir, source)
        value = first_value(raw, column, ORDER)
        fmt = infer_format(raw, value)
        tagged = tag_records(raw, makers[source](fmt), ORDER)
        parts.append(tagged.agg(
            F.count(F.lit(1)).cast("bigint").alias("rows_in"),
            F.count(F.when(F.col("reason_code").isNull(), 1)).cast("bigint").alias("kept"),
            F.count(F.when(F.col("reason_code").isNull() & F.col(column).isNotNull(), 1))
            .cast("bigint").alias("parsed"),
        ).select(F.lit(source).alias("source"), F.lit(column).alias("column_name"),
                 F.lit(value).cast("string").alias("first_value"),
                 F.lit(fmt or "mixed").alias("inferred_format"), "rows_in", "kept", "parsed"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_warehouse_jdbc(spark: SparkSession, data_dir: str, url: str | None = None,
                         properties: dict | None = None, connections: int = CONNECTIONS) -> DataFrame:
    """Load the six warehouse tables over JDBC (truncate, then insert) and verify them.

    The target tables must exist at ``url``. Without ``url`` a new in-memory
    Derby database inside this process is created with the declared tables;
    only a single-JVM (local) run can reach it. At most ``connections`` are open
    at a time. Returns per table the row
    count read back and the number of rows that differ from the tables
    built here.
    """
    import uuid

    from retailstar.sinks import jdbc

    own_database = url is None
    if own_database:
        url = f"jdbc:derby:memory:warehouse_{uuid.uuid4().hex[:8]};create=true"
        properties = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    properties = properties or {}
    checked = warehouse_tables(spark, data_dir, keep_internal=True)
    # A bad key must not leave emptied tables behind.
    warehouse.require_valid_keys(warehouse.key_violations(checked))
    tables = {name: warehouse.conform(df, name) for name, df in checked.items()}
    if own_database:
        jdbc.create_tables(spark, url, properties)
    jdbc.load_tables(tables, url, properties, connections)
    parts = []
    for name, want in tables.items():
        got = jdbc.read_table(spark, url, name, properties, connections).select(
            *[F.col(f.name).cast(f.dataType) for f in warehouse.WAREHOUSE_SCHEMAS[name].fields])
        got = got.persist()
        mismatched = got.exceptAll(want).count() + want.exceptAll(got).count()
        parts.append((name, got.count(), mismatched))
        got.unpersist()
    return spark.createDataFrame(parts, "table_name string, row_count bigint, mismatched_rows bigint")


# Further reports ----------------------------------------------------------

def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged rejects per source and reason text, so recurring bad values stand out."""
    return _rejects(spark, data_dir).where(F.col("logged")).groupBy("source", "reason_code", "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"))


def unpaid_orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders without any payment, per order month."""
    return reports.unpaid_orders_by_month(_table(spark, data_dir, "fact_orders"),
                                          _table(spark, data_dir, "fact_payments"))


def repeat_buyers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordering customers per month and those who had ordered in an earlier month."""
    return reports.repeat_buyers_by_month(_table(spark, data_dir, "fact_orders"))


def customer_sessions(spark: SparkSession, data_dir: str, gap: int = behaviour.SESSION_GAP_SECONDS) -> DataFrame:
    """Visits of each customer, and whether they led from viewing to the cart and to a purchase."""
    return behaviour.customer_sessions(_clean(spark, data_dir, "events", cleaning.default_specs()), gap)


def order_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every order, what its customer did in the shop since their previous order."""
    specs = cleaning.default_specs()
    return behaviour.order_journeys(_clean(spark, data_dir, "orders", specs), _clean(spark, data_dir, "events", specs))


def forecast_customer_orders(spark: SparkSession, data_dir: str, cutoff: date = forecast.CUTOFF,
                             days: int = forecast.DAYS) -> DataFrame:
    """How many orders each customer should place in the days after the cutoff, and how many they did."""
    return forecast.forecast_orders(*[_table(spark, data_dir, name) for name in ("dim_customers", "fact_orders", "fact_events")],
                                    cutoff, days)


def recommend_products(spark: SparkSession, data_dir: str, k: int = recommend.RECOMMENDATIONS) -> DataFrame:
    """For every buyer, the products they haven't bought that go best with what they have bought."""
    checkpoint_dir(spark)
    ship_package(spark)
    return recommend.recommend_products(_table(spark, data_dir, "fact_orders"), _table(spark, data_dir, "dim_products"), k)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who bought both products of a pair, and how far that exceeds chance."""
    checkpoint_dir(spark)
    return behaviour.products_bought_together(_table(spark, data_dir, "fact_orders"),
                                              _table(spark, data_dir, "dim_products"))


def customer_dimension_history(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Dated versions of each customer's name and city; rejected change records go to the CSV log."""
    path = scratch_path(spark, "tagged-changes")
    write_table(history.tag_changes(read_table(spark, data_dir, "shop_customer_changes")), path)
    changes = spark.read.parquet(path)
    _write_log(spark, changes.where(F.col("logged")), log_dir, "customer_changes")
    return history.customer_versions(_clean(spark, data_dir, "customers", cleaning.default_specs()), changes)


def revenue_by_city_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue by the city each customer lived in when ordering."""
    changes = history.tag_changes(read_table(spark, data_dir, "shop_customer_changes"))
    versions = history.customer_versions(_clean(spark, data_dir, "customers", cleaning.default_specs()), changes)
    return history.revenue_by_city_at_order(_table(spark, data_dir, "fact_orders"), versions)
