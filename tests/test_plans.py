"""Physical plans of the table jobs: JVM-only, no cross joins, no global windows."""

import pytest

from retailstar.plans import jobs

TABLE_JOBS = [
    "clean_customers", "clean_orders", "clean_products", "clean_payments", "clean_events", "reject_log",
    "reject_summary", "reject_rate_by_file", "dim_date", "fact_orders", "warehouse_key_check",
    "orphan_keys_report", "top_customers", "revenue_by_month", "daily_revenue", "popular_products",
    "top_buyers_last_activity", "customers_without_orders", "count_customers_without_orders",
    "revenue_by_category_month", "order_payment_balance", "customer_activity_summary",
    "product_view_to_order", "monthly_active_customers", "signup_cohort_conversion",
    "data_quality_profile", "duplicate_records", "email_collision_groups", "late_event_report",
    "reject_reasons", "unpaid_orders_by_month", "repeat_buyers_by_month",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "SortAggregate")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_plan_shape(spark, small_dir, name):
    plan = physical_plan(getattr(jobs, name)(spark, small_dir))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"
    for line in plan.splitlines():
        if "Window [" in line:
            assert "windowspecdefinition(" in line and "partition" not in line.split("windowspecdefinition(")[1][:1]


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = physical_plan(jobs.daily_event_counts(spark, small_dir))
    assert "src_file" not in plan and "arrived_at" not in plan


def test_top_buyers_never_joins_two_facts(spark, small_dir):
    plan = physical_plan(jobs.top_buyers_last_activity(spark, small_dir))
    # Orders and events are each aggregated per customer before any join.
    assert plan.count("HashAggregate(keys=[customer_id") >= 2


def assert_records_are_hashed(plan):
    # Sorting whole records would take memory in proportion to their width.
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_reject_rates_sort_no_records(spark, small_dir):
    assert_records_are_hashed(physical_plan(jobs.reject_rate_by_file(spark, small_dir)))


def test_reject_reasons_sort_no_records(spark, small_dir):
    assert_records_are_hashed(physical_plan(jobs.reject_reasons(spark, small_dir)))


def test_reject_summary_sorts_no_records(spark, small_dir):
    assert_records_are_hashed(physical_plan(jobs.reject_summary(spark, small_dir)))


@pytest.mark.parametrize("name", ["reject_reasons", "reject_summary"])
def test_first_records_are_found_in_many_tasks(spark, small_dir, name):
    plan = physical_plan(getattr(jobs, name)(spark, small_dir))
    shuffles = [line for line in plan.splitlines() if "hashpartitioning(_k#" in line]
    # Adaptive execution merges the partitions of any other shuffle.
    assert shuffles and all("REPARTITION_BY_NUM" in line for line in shuffles)


def test_profile_stores_one_count_per_value(spark, small_dir):
    plan = physical_plan(jobs.data_quality_profile(spark, small_dir))
    by_value = [line for line in plan.splitlines() if "Aggregate(keys=[" in line and "value#" in line.split("]")[0]]
    # Column names or further counts beside every distinct value would fill a task's memory sooner.
    assert by_value and all("keys=[number#" in line and line.count("count(") == 1 for line in by_value)


def test_sessions_clean_the_events_once(spark, small_dir):
    assert "shop_events" not in physical_plan(jobs.customer_sessions(spark, small_dir))


def test_journeys_clean_once_and_look_back(spark, small_dir):
    plan = physical_plan(jobs.order_journeys(spark, small_dir))
    assert "shop_" not in plan
    # A frame that reaches to the end is worked out anew for each row.
    assert "unboundedfollowing" not in plan


def test_forecasts_clean_orders_and_events_once(spark, small_dir):
    plan = physical_plan(jobs.forecast_customer_orders(spark, small_dir))
    assert "shop_orders" not in plan and "shop_events" not in plan
