"""Metric jobs against DuckDB queries; windowed metrics against a naive range join."""

import pytest

from starloom.jobs import metrics
from tests.support import assert_same_rows, duckdb_rows

CASES = [
    "metric_total_revenue_daily", "metric_total_customers_monthly",
    "line_sales_metrics_monthly", "metric_revenue_per_customer_monthly",
    "metric_items_per_sale_monthly", "revenue_by_order_hour", "total_profit_monthly",
    "cumulative_revenue_total", "cumulative_revenue_month_start",
    "cumulative_revenue_ttm_by_region", "weekly_customers", "monthly_customers",
    "export_monthly_revenue_summary", "export_sales_metrics_by_region",
    "export_cumulative_revenue", "cumulative_metrics_by_dimension",
]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("data", ["small", "odd"])
def test_metric_matches_reference_sql(spark, request, data, name):
    location = request.getfixturevalue(data)
    df = getattr(metrics, name)(spark, location)
    assert_same_rows(df, location, getattr(metrics, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("data", ["small", "odd"])
def test_approximate_weekly_customers_within_five_percent(spark, request, data):
    location = request.getfixturevalue(data)
    approx = {r.metric_time: r.weekly_customers
              for r in metrics.approx_weekly_customers(spark, location).collect()}
    _, exact = duckdb_rows(location, metrics.WEEKLY_CUSTOMERS_SQL)
    assert set(approx) == {d for d, _ in exact}
    for day, count in exact:
        assert abs(approx[day] - count) <= 0.05 * count, (day, approx[day], count)


@pytest.mark.parametrize("data", ["small", "odd"])
def test_approximate_monthly_customers_by_region_within_five_percent(spark, request, data):
    location = request.getfixturevalue(data)
    approx = {(r.metric_time__month, r.customer_region): r.total_customers
              for r in metrics.approx_monthly_customers_by_region(spark, location).collect()}
    sql = metrics.EXPORT_MONTHLY_REVENUE_SUMMARY_SQL.split("SELECT date_trunc")[0] + """
SELECT date_trunc('month', f.order_date)::DATE, c.region, count(DISTINCT f.customer_key)
FROM fct_orders f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1, 2"""
    _, exact = duckdb_rows(location, sql)
    assert set(approx) == {(m, r) for m, r, _ in exact}
    for month, region, count in exact:
        assert abs(approx[(month, region)] - count) <= 0.05 * count


def test_export_is_a_table_that_other_sessions_query_and_is_replaced(spark, small, odd):
    for location in (small, odd):
        stored = metrics.export_cumulative_revenue(spark, location)
        other = spark.newSession().table("semantic_layer.cumulative_revenue")
        assert sorted(other.collect()) == sorted(stored.collect())
