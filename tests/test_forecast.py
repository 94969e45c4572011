"""Order forecasts: quality on later orders, and no use of anything dated after the cutoff."""

import os
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailstar.operators.forecast import LEAST, forecast_orders
from retailstar.plans import jobs

DATA = os.environ["TEST_DATA_DIR"]
CUT = date(2024, 7, 1)


def deviance(actual, expected):
    logs = np.where(actual > 0, actual * np.log(np.maximum(actual, 1) / expected), 0)
    return np.mean(logs - actual + expected)


def test_forecasts_beat_the_mean_on_later_orders(spark):
    rows = jobs.forecast_customer_orders(spark, os.path.join(DATA, "sf0.01")).toPandas()
    actual, expected = rows["actual_orders"].to_numpy(float), rows["expected_orders"].to_numpy()
    assert len(rows) >= 3000 and rows["customer_id"].is_unique
    assert np.isfinite(expected).all() and (expected > 0).all()
    assert deviance(actual, expected) <= 0.7 * deviance(actual, np.full(len(actual), actual.mean()))


@pytest.fixture
def shop(spark):
    customers = spark.createDataFrame(
        [(i, None if i == 3 else date(2023, 1, 1)) for i in range(12)] + [(99, CUT)], "customer_id long, created_at date")
    orders = [(i, CUT + timedelta(days=step)) for i in range(1, 8) for step in range(-400, 200, 90 // i)]
    orders = spark.createDataFrame([*orders, (None, CUT), (77, CUT)], "customer_id long, date_id date")
    events = spark.createDataFrame([(1, CUT - timedelta(days=3)), (2, CUT), (None, CUT)], "customer_id long, date_id date")
    return customers, orders, events


def forecasts(*tables):
    return {r.customer_id: (r.expected_orders, r.actual_orders) for r in forecast_orders(*tables, CUT, 180).collect()}


def test_nothing_after_the_cutoff_enters_a_forecast(shop):
    customers, orders, events = shop
    full = forecasts(*shop)
    assert set(full) == set(range(12))  # customer 99 signed up on the cutoff
    assert full[7][0] > full[1][0] > full[0][0] > 0
    in_time = F.col("date_id").between(CUT, CUT + timedelta(days=179))
    assert full[5][1] == orders.where(in_time & (F.col("customer_id") == 5)).count()
    before = F.col("date_id") < F.lit(CUT)
    cut = forecasts(customers, orders.where(before), events.where(before))
    assert {k: v[0] for k, v in cut.items()} == pytest.approx({k: v[0] for k, v in full.items()})
    assert {v[1] for v in cut.values()} == {0}


def test_without_orders_every_forecast_is_the_least(shop):
    customers, orders, events = shop
    assert set(forecasts(customers, orders.limit(0), events).values()) == {(LEAST, 0)}
    assert forecasts(customers.limit(0), orders, events) == {}


def test_odd_tables_get_finite_forecasts(spark, odd_dir):
    rows = jobs.forecast_customer_orders(spark, odd_dir).toPandas()
    assert np.isfinite(rows["expected_orders"]).all() and (rows["expected_orders"] > 0).all()
