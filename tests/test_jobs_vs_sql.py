"""Every table job against its DuckDB statement, on the small and odd tables."""

import pytest

from compare import diff, duck
from retailstar.plans import duckdb_sql as sql
from retailstar.plans import jobs

CASES = {
    "clean_customers": (jobs.clean_customers, sql.CLEAN_CUSTOMERS_SQL, False),
    "clean_customers_nulls_distinct": (jobs.clean_customers_nulls_distinct, sql.CLEAN_CUSTOMERS_NULLS_DISTINCT_SQL, False),
    "clean_orders": (jobs.clean_orders, sql.CLEAN_ORDERS_SQL, False),
    "clean_products": (jobs.clean_products, sql.CLEAN_PRODUCTS_SQL, False),
    "clean_products_locale": (jobs.clean_products_locale, sql.CLEAN_PRODUCTS_LOCALE_SQL, False),
    "clean_payments": (jobs.clean_payments, sql.CLEAN_PAYMENTS_SQL, False),
    "clean_events": (jobs.clean_events, sql.CLEAN_EVENTS_SQL, False),
    "reject_log": (jobs.reject_log, sql.REJECT_LOG_SQL, False),
    "reject_summary": (jobs.reject_summary, sql.REJECT_SUMMARY_SQL, False),
    "reject_rate_by_file": (jobs.reject_rate_by_file, sql.REJECT_RATE_BY_FILE_SQL, False),
    "dim_customers": (jobs.dim_customers, sql.DIM_CUSTOMERS_SQL, False),
    "dim_products": (jobs.dim_products, sql.DIM_PRODUCTS_SQL, False),
    "dim_date": (jobs.dim_date, sql.DIM_DATE_SQL, False),
    "fact_orders": (jobs.fact_orders, sql.FACT_ORDERS_SQL, False),
    "fact_payments": (jobs.fact_payments, sql.FACT_PAYMENTS_SQL, False),
    "fact_events": (jobs.fact_events, sql.FACT_EVENTS_SQL, False),
    "orphan_keys_report": (jobs.orphan_keys_report, sql.ORPHAN_KEYS_REPORT_SQL, False),
    "daily_revenue": (jobs.daily_revenue, sql.DAILY_REVENUE_SQL, False),
    "top_buyers_true_orders": (jobs.top_buyers_true_orders, sql.TOP_BUYERS_TRUE_ORDERS_SQL, True),
    "customers_without_orders": (jobs.customers_without_orders, sql.CUSTOMERS_WITHOUT_ORDERS_SQL, True),
    "count_customers_without_orders": (jobs.count_customers_without_orders, sql.COUNT_CUSTOMERS_WITHOUT_ORDERS_SQL, False),
    "count_ordering_customers": (jobs.count_ordering_customers, sql.COUNT_ORDERING_CUSTOMERS_SQL, False),
    "revenue_by_category_month": (jobs.revenue_by_category_month, sql.REVENUE_BY_CATEGORY_MONTH_SQL, False),
    "revenue_by_status_currency": (jobs.revenue_by_status_currency, sql.REVENUE_BY_STATUS_CURRENCY_SQL, False),
    "payment_method_mix": (jobs.payment_method_mix, sql.PAYMENT_METHOD_MIX_SQL, False),
    "order_payment_balance": (jobs.order_payment_balance, sql.ORDER_PAYMENT_BALANCE_SQL, False),
    "customer_activity_summary": (jobs.customer_activity_summary, sql.CUSTOMER_ACTIVITY_SUMMARY_SQL, False),
    "daily_event_counts": (jobs.daily_event_counts, sql.DAILY_EVENT_COUNTS_SQL, False),
    "product_view_to_order": (jobs.product_view_to_order, sql.PRODUCT_VIEW_TO_ORDER_SQL, False),
    "monthly_active_customers": (jobs.monthly_active_customers, sql.MONTHLY_ACTIVE_CUSTOMERS_SQL, False),
    "signup_cohort_conversion": (jobs.signup_cohort_conversion, sql.SIGNUP_COHORT_CONVERSION_SQL, False),
}


CASES.update({
    "data_quality_profile": (jobs.data_quality_profile, sql.DATA_QUALITY_PROFILE_SQL, False),
    "duplicate_records": (jobs.duplicate_records, sql.DUPLICATE_RECORDS_SQL, False),
    "email_collision_groups": (jobs.email_collision_groups, sql.EMAIL_COLLISION_GROUPS_SQL, False),
    "late_event_report": (jobs.late_event_report, sql.LATE_EVENT_REPORT_SQL, False),
    "order_journeys": (jobs.order_journeys, sql.ORDER_JOURNEYS_SQL, False),
    "reject_reasons": (jobs.reject_reasons, sql.REJECT_REASONS_SQL, False),
    "unpaid_orders_by_month": (jobs.unpaid_orders_by_month, sql.UNPAID_ORDERS_BY_MONTH_SQL, False),
    "repeat_buyers_by_month": (jobs.repeat_buyers_by_month, sql.REPEAT_BUYERS_BY_MONTH_SQL, False),
})


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, small_dir, odd_dir):
    path = small_dir if request.param == "small" else odd_dir
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, tables, name):
    path, con = tables
    job, statement, ordered = CASES[name]
    got = job(spark, path).collect()
    want = con.execute(statement).fetchall()
    problem = diff(got, want, ordered)
    assert not problem, f"{name}: {problem}"
