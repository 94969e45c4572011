"""Cleaning, warehouse and reports on the hand-built fixture."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import source_frames
from retailstar.operators import cleaning, reports, rules, warehouse


@pytest.fixture(scope="module")
def raw(spark):
    return source_frames(spark)


@pytest.fixture(scope="module")
def tagged(raw):
    return cleaning.tag_all(raw)


@pytest.fixture(scope="module")
def tables(tagged):
    specs = cleaning.default_specs()
    clean = {s: tagged[s].where(F.col("reason_code").isNull()).select("rec_no", *specs[s].output)
             for s in tagged}
    return warehouse.build_tables(clean)


def _key(t):
    return tuple("" if v is None else str(v) for v in t)


def ordered(rows):
    return sorted(rows, key=_key)


def outcomes(df):
    rows = [(r.record_id, r.reason_code, r.logged) for r in df.where(F.col("reason_code").isNotNull()).collect()]
    return sorted(rows, key=_key)


def kept_ids(df, col):
    return sorted(r[col] for r in df.where(F.col("reason_code").isNull()).select(col).collect())


def test_customers(tagged):
    t = tagged["customers"]
    assert kept_ids(t, "customer_id") == [1, 2, 3, 6, 7]
    assert outcomes(t) == ordered([(None, "missing_customer_id", True), ("4", "duplicate_email", True),
                                  ("5", "duplicate_email", True), ("2", "duplicate_email", True)])
    phones = {r.customer_id: r.phone for r in t.where(F.col("reason_code").isNull()).collect()}
    assert phones == {1: "9001112233", 2: None, 3: "8(900)222-33-44", 6: None, 7: "UNKNOWN"}
    first = t.where(F.col("customer_id") == 1).first()
    assert (first.full_name, first.email) == ("Анна Тест", "a@example.com")
    assert t.where(F.col("customer_id") == 3).first().created_at is None


def test_customer_reasons(tagged):
    reasons = {r.rec_no: r.reason for r in tagged["customers"].where(F.col("reason_code").isNotNull()).collect()}
    assert reasons[3] == "дубль email: nan"
    assert reasons[4] == "дубль email: a@example.com"
    assert reasons[5] == "пустой customer_id"


def test_customers_nulls_distinct(raw):
    kept = cleaning.clean_customers(raw["customers"], nulls_equal=False)
    assert sorted(r.customer_id for r in kept.collect()) == [1, 2, 3, 4, 6, 7]


def test_orders(tagged):
    t = tagged["orders"]
    kept = t.where(F.col("reason_code").isNull()).collect()
    assert sorted((r.order_id, r.rec_no) for r in kept) == [
        (100, 0), (101, 1), (102, 2), (103, 3), (104, 4), (107, 11), (109, 9)]
    assert outcomes(t) == ordered([
        ("105", "invalid_timestamp", True), ("106", "missing_customer_id", True),
        ("107", "non_positive_quantity", True), ("108", "missing_quantity", False),
        ("100", "duplicate_key", False)])
    times = {r.order_id: r.order_timestamp for r in kept}
    assert times[102] == dt.datetime(2025, 2, 3)
    assert times[104] == dt.datetime(2025, 2, 13)
    assert times[101] == dt.datetime(2025, 1, 31, 23, 59, 59)
    assert {r.order_id: r.customer_id for r in kept}[101] == 1


def test_products(tagged, raw):
    t = tagged["products"]
    assert kept_ids(t, "product_id") == [10, 11, 12, 15]
    assert outcomes(t) == ordered([("13", "non_positive_price", True), ("14", "missing_price", False),
                                  ("10", "duplicate_key", True)])
    active = {r.product_id: r.is_active for r in t.where(F.col("reason_code").isNull()).collect()}
    assert active == {10: True, 11: False, 12: True, 15: True}
    locale = {r.product_id: r.is_active for r in cleaning.clean_products(raw["products"], boolean_mode="locale").collect()}
    assert locale == {10: True, 11: False, 12: False, 15: None}
    first = t.where(F.col("product_id") == 10).first()
    assert (first.product_name, first.category) == ("Guitar", "Strings")


def test_payments(tagged):
    t = tagged["payments"]
    kept = {r.payment_id: r for r in t.where(F.col("reason_code").isNull()).collect()}
    assert sorted(kept) == [200, 203, 204]
    assert outcomes(t) == ordered([("201", "invalid_amount", True), ("205", "invalid_amount", True),
                                  ("202", "non_positive_amount", True), ("200", "duplicate_key", False)])
    assert kept[203].payment_method == "unknown"
    assert kept[204].amount == Decimal("10.0000")
    assert kept[203].payment_timestamp is None and kept[204].payment_timestamp is None
    assert kept[200].amount == Decimal("201.0000")


def test_events(tagged):
    t = tagged["events"]
    assert kept_ids(t, "event_id") == [300, 301, 302]
    assert outcomes(t) == ordered([("BAD_ID", "invalid_timestamp", True), ("303", "missing_customer_id", True),
                                  ("300", "duplicate_key", False)])


def test_reconciliation(tagged, raw):
    for s in cleaning.SOURCES:
        assert tagged[s].count() == raw[s].count()
    log = cleaning.reject_log(tagged)
    assert log.count() == 19
    assert log.where("logged").count() == 14


def test_dim_date(tables):
    rows = {r.date_id: r.weekday for r in tables["dim_date"].collect()}
    assert rows == {dt.date(2025, 1, 6): 0, dt.date(2025, 1, 7): 1, dt.date(2025, 1, 31): 4,
                    dt.date(2025, 2, 3): 0, dt.date(2025, 2, 13): 3, dt.date(2025, 3, 2): 6,
                    dt.date(2025, 3, 9): 6}
    assert tables["dim_date"].where(F.col("date_id") == dt.date(2025, 3, 2)).first().month_name == "March"


def test_reports(tables):
    t = tables
    q1 = [(r.customer_id, r.total_spent) for r in reports.top_customers(t["fact_orders"], t["dim_customers"]).collect()]
    assert q1 == [(7, None), (1, Decimal("226.00")), (2, Decimal("51.01"))]
    q2 = [(r.month_name, r.revenue) for r in reports.revenue_by_month(t["fact_orders"], t["dim_date"]).collect()]
    assert q2 == [("January", Decimal("221.00")), ("February", Decimal("63.01")), ("March", None)]
    q3 = [(r.product_id, r.order_count, r.total_revenue)
          for r in reports.popular_products(t["fact_orders"], t["dim_products"]).collect()]
    assert q3 == [(10, 3, Decimal("209.01")), (11, 2, Decimal("25.00")), (12, 1, None)]
    q4 = [(r.customer_id, r.total_orders, r.last_activity)
          for r in reports.top_buyers(t["dim_customers"], t["fact_orders"], t["fact_events"]).collect()]
    assert q4 == [(1, 6, dt.date(2025, 3, 9)), (2, 2, None), (7, 1, None)]
    q4b = [(r.customer_id, r.total_orders)
           for r in reports.top_buyers(t["dim_customers"], t["fact_orders"], t["fact_events"], fanout=False).collect()]
    assert q4b == [(1, 3), (2, 2), (7, 1)]
    q5 = [r.customer_id for r in reports.customers_without_orders(t["dim_customers"], t["fact_orders"]).collect()]
    assert q5 == [3, 6]
    assert reports.count_customers_without_orders(t["dim_customers"], t["fact_orders"]).first()["count"] == 2
    assert reports.count_ordering_customers(t["fact_orders"]).first().customers == 4


def test_key_check_passes_and_fails(spark, tagged, raw):
    specs = cleaning.default_specs()
    clean = {s: tagged[s].where(F.col("reason_code").isNull()).select("rec_no", *specs[s].output, "_bad", "record_id")
             for s in tagged}
    assert warehouse.key_violations(warehouse.build_tables(clean, keep_internal=True)).count() == 0
    # Same id, different email: both customers survive cleaning and break the key.
    extra = spark.createDataFrame([(99, "1", "Other", "z@example.com", None, None, None, "c.csv")],
                                  raw["customers"].schema)
    twice = cleaning.tag_records(raw["customers"].unionByName(extra), specs["customers"])
    dims = {"dim_customers": warehouse.dim_customers(twice.where(F.col("reason_code").isNull()), keep_internal=True)}
    problems = warehouse.key_violations(dims).collect()
    assert [(p.problem, p.key_value, p.rows) for p in problems] == [("repeated_key", "1", 2)]


def test_partitioning_does_not_change_results(raw):
    specs = cleaning.default_specs()
    for s in cleaning.SOURCES:
        a = cleaning.tag_records(raw[s], specs[s]).drop("_bad")
        b = cleaning.tag_records(raw[s].repartition(5), specs[s]).drop("_bad")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_first_records_are_joined_as_bits(spark):
    records = spark.range(640).select(F.col("id").alias(rules.ORD), F.floor(F.col("id") / 2).alias("k"))
    bits, same_span, is_first = rules._firsts(records, F.col("k"), ())
    assert bits.count() == 640 // rules.SPAN
    assert sorted(r[0] for r in records.join(bits, same_span & is_first, "left_semi").collect()) == list(range(0, 640, 2))


def test_first_record_among_far_apart_ones(spark):
    far = 3 << rules.STRETCH_DIGITS
    rows = [(n, key, "5", "2024-01-01 00:00:00") for n, key in
            [(far, "a"), (7, "a"), (far + 1, "b"), (2 * far, "b"), (9, None), (far + 2, None), (8, "a")]]
    raw = spark.createDataFrame(rows, "rec_no long, event_id string, customer_id string, event_timestamp string")
    raw = raw.selectExpr("*", "'1' AS product_id", "'view' AS event_type")
    spec = cleaning.events_spec()
    kept = rules.tag_records(raw, spec).where(F.col("reason_code").isNull())
    assert sorted(r.rec_no for r in kept.collect()) == [7, 9, far + 1]
    assert sorted(r.rec_no for r in rules.clean_records(raw, spec).collect()) == [7, 9, far + 1]
