"""Values worked out by hand for the cases where spelling, size or missing ids matter."""

import datetime as dt
import random

from retailstar.operators import cleaning, reports
from retailstar.operators.graph import component_edges
from retailstar.operators.quality import profile_columns
from retailstar.operators.rules import kept_rows, tag_records
from retailstar.plans import jobs


def records(spark, source, rows):
    names = cleaning.RAW_COLUMNS[source]
    schema = "rec_no long, " + ", ".join(f"{n} string" for n in names)
    return spark.createDataFrame([(i, *[row.get(n) for n in names]) for i, row in enumerate(rows)], schema)


def test_an_order_id_with_zero_fraction_is_the_same_order(spark):
    row = {"customer_id": "1", "quantity": "1", "order_timestamp": "2024-01-01"}
    raw = records(spark, "orders", [{**row, "order_id": i} for i in ("12", "12.0", "x", "x", "13")])
    kept = kept_rows(tag_records(raw, cleaning.orders_spec()), cleaning.orders_spec()).collect()
    assert sorted(r.rec_no for r in kept) == [0, 2, 4]


def test_tiny_amounts_are_positive_and_huge_ones_are_numbers(spark):
    amounts = ["0.00004", "100000000000000000000", "0", "1e3", "12,50", "1d", "-0.00001"]
    raw = records(spark, "payments", [{"payment_id": str(i), "amount": a} for i, a in enumerate(amounts)])
    got = {r.rec_no: (r.reason_code, r._bad) for r in tag_records(raw, cleaning.payments_spec()).collect()}
    assert got == {0: (None, False), 1: (None, True), 2: ("non_positive_amount", False), 3: (None, False),
                   4: ("invalid_amount", True), 5: ("invalid_amount", True), 6: ("non_positive_amount", False)}


def facts(spark):
    day = dt.date(2024, 1, 5)
    customers = spark.createDataFrame([(1, "Ann"), (2, "Bo")], "customer_id long, full_name string")
    orders = spark.createDataFrame(
        [(None, 1, day), (7, 1, day), (8, 2, day)], "order_id long, customer_id long, date_id date")
    events = spark.createDataFrame([(2, day), (2, day), (2, day)], "customer_id long, date_id date")
    return customers, orders, events


def test_top_buyers_count_rows_even_without_an_order_id(spark):
    joined = reports.top_buyers(*facts(spark)).collect()
    assert [(r.customer_id, r.total_orders) for r in joined] == [(2, 3), (1, 2)]
    true = reports.top_buyers(*facts(spark), fanout=False).collect()
    assert [(r.customer_id, r.total_orders) for r in true] == [(1, 2), (2, 1)]


def test_a_long_shuffled_chain_is_one_component(spark):
    ids = list(range(3000))
    random.Random(3).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])) + [(9001, 9000)], "src long, dst long")
    roots = component_edges(edges).collect()
    assert {(r.src, r.dst) for r in roots} == {(i, 0) for i in range(1, 3000)} | {(9001, 9000)}


def test_cleaners_leave_their_reject_log(spark, small_dir, scratch):
    log = f"{scratch}/log"
    for _ in range(2):
        kept = jobs.clean_payments(spark, small_dir, log).count()
    rows = spark.read.option("header", True).option("escape", '"').csv(log)
    assert kept > 0 and rows.columns == ["source", "record_id", "reason"]
    assert rows.count() == jobs.reject_log(spark, small_dir, f"{scratch}/all").where(
        "logged AND source = 'payments'").count() > 0


def test_profile_of_missing_repeated_and_padded_cells(spark):
    rows = [(1, "a", None), (2, "a", ""), (3, " a", "N/A"), (4, None, "N/A"), (5, "a\u00a0", "n/a "), (6, "A", None)]
    some = spark.createDataFrame(rows, "rec_no long, name string, city string")
    found = profile_columns({"some": some, "none": some.where("false"), "same": some.select("name")})
    assert sorted(map(tuple, found.collect())) == [
        ("none", "city", 0, 0, 0, 0, 0), ("none", "name", 0, 0, 0, 0, 0),
        ("same", "name", 6, 1, 0, 2, 4),
        ("some", "city", 6, 2, 3, 1, 3), ("some", "name", 6, 1, 0, 2, 4)]
    assert found.columns == ["table_name", "column_name", "rows", "nulls", "null_tokens", "padded", "distinct_values"]
