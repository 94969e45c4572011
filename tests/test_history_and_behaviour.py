"""Customer versions, visits and products bought together, against values worked out by hand."""

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from retailstar.operators import behaviour, history
from retailstar.plans import jobs

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_versions_follow_the_last_change_of_a_day(spark):
    customers = spark.createDataFrame(
        [(5, 1, "Later", "Z"), (2, 1, "Ann", "A"), (3, 2, None, None), (4, None, "No id", "A")],
        "rec_no long, customer_id long, full_name string, city string")
    rows = [("1", "Ann", "B", "2024-01-05 09:00:00"), ("1", "Ann", "C", "2024-01-05 10:00:00"),
            ("1", " Ann ", "C", "2024-01-07 10:00:00"), ("1", "Ann", "N/A", "2024-02-01 00:00:00"),
            ("2", None, None, "2024-01-01 00:00:00"), ("9", "Ghost", "A", "2024-01-01 00:00:00"),
            (None, "X", "A", "2024-01-01 00:00:00"), ("1", "X", "A", "yesterday")]
    changes = history.tag_changes(spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)],
        "rec_no long, customer_id string, full_name string, city string, changed_at string"))
    assert {r.rec_no: r.reason_code for r in changes.where("logged").collect()} == {
        6: "missing_customer_id", 7: "invalid_timestamp"}
    versions = history.customer_versions(customers, changes)
    d1, d2 = date(2024, 1, 5), date(2024, 2, 1)
    assert {tuple(r) for r in versions.collect()} == {
        (1, "Ann", "A", None, d1, False), (1, "Ann", "C", d1, d2, False), (1, "Ann", None, d2, None, True),
        (2, None, None, None, None, True)}
    orders = spark.createDataFrame([(1, date(2024, 1, 4), 1), (1, d1, 2), (1, date(2024, 1, 31), 3), (1, d2, 4), (7, d1, 9)],
                                   "customer_id long, date_id date, total_amount int")
    orders = orders.withColumn("total_amount", F.col("total_amount").cast("decimal(29,4)"))
    assert {(r.month, r.city, r.orders, int(r.revenue)) for r in history.revenue_by_city_at_order(orders, versions).collect()} == {
        (1, "A", 1, 1), (1, "C", 2, 5), (2, None, 1, 4)}


def test_sessions_end_after_a_longer_pause_only(spark):
    times = [(1, 5, "VIEW", "23:50:00"), (1, 5, None, "23:59:59"), (1, 6, "purchase", "10:00:00"),
             (1, None, "login", "10:30:00"), (1, 7, "add_to_cart", "11:00:01"), (None, 7, "view", "11:00:00")]
    events = [(c, p, k, datetime.fromisoformat(f"2024-01-01 {t}")) for c, p, k, t in times]
    events.append((1, 8, "view", datetime(2024, 1, 2, 0, 29, 59)))
    got = behaviour.customer_sessions(spark.createDataFrame(
        events, "customer_id long, product_id long, event_type string, event_timestamp timestamp_ntz")).collect()
    assert {(r.session_start.hour, r.session_end.minute, r.events, r.products, r.viewed, r.added_to_cart, r.purchased)
            for r in got} == {(23, 29, 3, 2, True, False, False), (10, 30, 2, 1, False, False, True),
                              (11, 0, 1, 1, False, True, False)}


def test_events_belong_to_the_next_order_of_their_customer(spark):
    def at(text):
        return datetime.fromisoformat(f"2024-01-{text}")

    orders = [(1, 10, 1, 5, at("02 10:30:00")), (2, 11, 1, 6, at("02 10:30:00")), (3, 12, 1, None, at("05 00:00:00")),
              (4, 13, 2, 5, at("01 00:00:00")), (5, None, None, 5, at("09 00:00:00"))]
    events = [(1, 5, "VIEW", at("01 23:00:00")), (1, 6, "view", at("02 10:30:00")), (1, 5, "search", at("02 10:00:00")),
              (1, None, "view", at("02 10:30:01")), (1, 5, None, at("04 23:59:59")), (1, 5, "view", at("05 00:00:01")),
              (2, 5, "view", at("03 00:00:00")), (None, 5, "view", at("01 00:00:00"))]
    got = behaviour.order_journeys(
        spark.createDataFrame(orders, "rec_no long, order_id long, customer_id long, product_id long, order_timestamp timestamp_ntz"),
        spark.createDataFrame(events, "customer_id long, product_id long, event_type string, event_timestamp timestamp_ntz"))
    assert {tuple(r) for r in got.collect()} == {
        (10, 1, 3, at("01 23:00:00"), at("02 10:30:00"), True), (11, 1, 0, None, None, False),
        (12, 1, 2, at("02 10:30:01"), at("04 23:59:59"), False), (13, 2, 0, None, None, False),
        (None, None, 0, None, None, False)}


def test_pairs_of_products_count_customers_once(spark):
    orders = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 3), (None, 1), (3, 99)],
                                   "customer_id long, product_id long")
    catalogue = spark.createDataFrame([(1,), (2,), (3,)], "product_id long")
    got = {(r.product_a, r.product_b): (r.customers, r.lift) for r in
           behaviour.products_bought_together(orders, catalogue).collect()}
    assert got == {(1, 2): (2, pytest.approx(1.5)), (1, 3): (1, pytest.approx(0.75)), (2, 3): (1, pytest.approx(0.75))}


def test_jobs_cover_every_event_and_customer(spark, tmp_path):
    assert jobs.customer_sessions(spark, SMALL).agg(F.sum("events")).first()[0] == jobs.fact_events(
        spark, SMALL).where("customer_id IS NOT NULL").count()
    versions = jobs.customer_dimension_history(spark, SMALL, str(tmp_path / "log"))
    assert versions.where("is_current").count() == jobs.dim_customers(spark, SMALL).select("customer_id").distinct().count()
    assert any(p.name.endswith(".csv") for p in (tmp_path / "log").iterdir())
    assert jobs.revenue_by_city_at_order(spark, SMALL).count() > 0
    assert jobs.products_bought_together(spark, SMALL).count() > 0
