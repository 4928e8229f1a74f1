"""Metric jobs: sliced metrics, windowed metrics on the daily spine, and saved queries.

Saved queries are written as tables of the ``semantic_layer`` schema in the warehouse folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.context import SPINE_AS_OF, StarModels, replace_named_table
from starloom.jobs.oracle import star_sql
from starloom.plans import metrics as m
from starloom.plans.marts import daily_spine
from starloom.session import shared_dir

# Start of the monthly revenue summary.
SUMMARY_SINCE = dt.date(2024, 1, 1)


def export_table(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Replace table ``semantic_layer.<name>`` and return the stored table."""
    return replace_named_table(spark, "semantic_layer", name, df)


def metric_total_revenue_daily(spark: SparkSession, location: str) -> DataFrame:
    return m.metric_total_revenue_daily(StarModels(spark, location).fct_orders)


def metric_total_customers_monthly(spark: SparkSession, location: str) -> DataFrame:
    return m.metric_total_customers_monthly(StarModels(spark, location).fct_orders)


def line_sales_metrics_monthly(spark: SparkSession, location: str) -> DataFrame:
    return m.line_sales_metrics_monthly(StarModels(spark, location).fct_order_items)


def metric_revenue_per_customer_monthly(spark: SparkSession, location: str) -> DataFrame:
    return m.metric_revenue_per_customer_monthly(StarModels(spark, location).fct_orders)


def metric_items_per_sale_monthly(spark: SparkSession, location: str) -> DataFrame:
    return m.metric_items_per_sale_monthly(StarModels(spark, location).fct_order_items)


def revenue_by_order_hour(spark: SparkSession, location: str) -> DataFrame:
    return m.revenue_by_order_hour(StarModels(spark, location).fct_orders)


def total_profit_monthly(spark: SparkSession, location: str) -> DataFrame:
    models = StarModels(spark, location)
    return m.total_profit_monthly(models.fct_orders, models.fct_order_items)


def cumulative_revenue_total(spark: SparkSession, location: str) -> DataFrame:
    models = StarModels(spark, location)
    return m.cumulative_revenue_total(models.fct_orders, models.daily_spine)


def cumulative_revenue_month_start(spark: SparkSession, location: str) -> DataFrame:
    return m.cumulative_revenue_month_start(cumulative_revenue_total(spark, location))


def cumulative_revenue_ttm_by_region(spark: SparkSession, location: str) -> DataFrame:
    models = StarModels(spark, location)
    return m.cumulative_revenue_ttm_by_region(models.fct_orders, models.dim_customers,
                                              models.daily_spine)


def weekly_customers(spark: SparkSession, location: str) -> DataFrame:
    models = StarModels(spark, location)
    return m.weekly_customers(models.fct_orders, models.daily_spine)


def monthly_customers(spark: SparkSession, location: str) -> DataFrame:
    models = StarModels(spark, location)
    return m.monthly_customers(models.fct_orders, models.daily_spine)


def approx_weekly_customers(spark: SparkSession, location: str) -> DataFrame:
    models = StarModels(spark, location)
    return m.approx_weekly_customers(models.fct_orders, models.daily_spine)


def approx_monthly_customers_by_region(spark: SparkSession, location: str) -> DataFrame:
    models = StarModels(spark, location)
    return m.approx_monthly_customers_by_region(models.fct_orders, models.dim_customers)


def cumulative_metrics_by_dimension(spark: SparkSession, location: str,
                                    as_of: dt.date | None = None) -> DataFrame:
    """Cumulative metrics per dimension value, reported around ``as_of`` (the newest order day)."""
    models = StarModels(spark, location)
    shared_dir(spark)  # the slices are read several times, so they are stored once
    slices = m.dimension_slices(models.fct_orders, models.dim_customers).checkpoint()
    as_of = as_of or slices.agg(F.max("order_date")).first()[0] or SPINE_AS_OF
    return m.cumulative_metrics_by_dimension(slices, daily_spine(spark, as_of))


def export_monthly_revenue_summary(spark: SparkSession, location: str,
                                   models: StarModels | None = None) -> DataFrame:
    models = models or StarModels(spark, location)
    summary = m.monthly_revenue_summary(models.fct_orders, SUMMARY_SINCE)
    return export_table(spark, "monthly_revenue_summary", summary)


def export_sales_metrics_by_region(spark: SparkSession, location: str,
                                   models: StarModels | None = None) -> DataFrame:
    models = models or StarModels(spark, location)
    result = m.sales_metrics_by_region(models.fct_orders, models.fct_order_items,
                                       models.dim_customers)
    return export_table(spark, "sales_metrics_by_region", result)


def export_cumulative_revenue(spark: SparkSession, location: str,
                              models: StarModels | None = None) -> DataFrame:
    """Trailing twelve-month revenue per spine day, stored and kept cached for re-reads."""
    models = models or StarModels(spark, location)
    ttm = m.cumulative_revenue_ttm(models.fct_orders, models.daily_spine) \
        .withColumnRenamed("metric_time", "metric_time__day")
    stored = export_table(spark, "cumulative_revenue", ttm)
    return stored.persist(StorageLevel.MEMORY_AND_DISK)


_SPINE = """, spine AS (
  SELECT CAST(range AS DATE) AS d
  FROM range(TIMESTAMP '2020-07-01', TIMESTAMP '2025-07-31', INTERVAL 1 DAY)
)
"""

METRIC_TOTAL_REVENUE_DAILY_SQL = star_sql("""
SELECT order_date AS metric_time, CAST(sum(gross_item_sales_amount) AS DECIMAL(38,2)) AS total_revenue
FROM fct_orders GROUP BY 1""")
METRIC_TOTAL_CUSTOMERS_MONTHLY_SQL = star_sql("""
SELECT date_trunc('month', order_date)::DATE AS metric_time__month,
       count(DISTINCT customer_key) AS total_customers
FROM fct_orders GROUP BY 1""")
LINE_SALES_METRICS_MONTHLY_SQL = star_sql("""
SELECT date_trunc('month', order_date)::DATE AS metric_time__month,
       sum(supplier_cost) AS total_expense, sum(net_item_sales_amount) AS total_supplier_revenue,
       sum(gross_item_sales_amount) AS total_supplier_gross_revenue,
       sum(gross_item_sales_amount) AS total_gross_sales,
       CAST(sum(quantity) AS BIGINT) AS total_items_sold,
       CAST(sum(gross_item_sales_amount) AS DOUBLE) / count(gross_item_sales_amount)
         AS average_gross_sales
FROM fct_order_items GROUP BY 1""")
METRIC_REVENUE_PER_CUSTOMER_MONTHLY_SQL = star_sql("""
SELECT date_trunc('month', order_date)::DATE AS metric_time__month,
       CAST(sum(gross_item_sales_amount) AS DECIMAL(38,2)) AS total_revenue,
       count(DISTINCT customer_key) AS total_customers,
       CAST(sum(gross_item_sales_amount) AS DOUBLE) / nullif(count(DISTINCT customer_key), 0)
         AS average_revenue_per_customer
FROM fct_orders GROUP BY 1""")
METRIC_ITEMS_PER_SALE_MONTHLY_SQL = star_sql("""
SELECT date_trunc('month', order_date)::DATE AS metric_time__month,
       CAST(sum(quantity) AS BIGINT) AS total_items_sold,
       sum(gross_item_sales_amount) AS total_gross_sales,
       CAST(sum(quantity) AS DOUBLE) / nullif(CAST(sum(gross_item_sales_amount) AS DOUBLE), 0)
         AS average_items_per_sale
FROM fct_order_items GROUP BY 1""")
REVENUE_BY_ORDER_HOUR_SQL = star_sql("""
SELECT date_trunc('hour', order_time) AS metric_time__hour,
       CAST(sum(gross_item_sales_amount) AS DECIMAL(38,2)) AS total_revenue, count(*) AS order_count
FROM fct_orders GROUP BY 1""")
TOTAL_PROFIT_MONTHLY_SQL = star_sql("""
, r AS (SELECT date_trunc('month', order_date)::DATE AS m,
               CAST(sum(gross_item_sales_amount) AS DECIMAL(38,2)) AS total_revenue
        FROM fct_orders GROUP BY 1),
  e AS (SELECT date_trunc('month', order_date)::DATE AS m, sum(supplier_cost) AS total_expense
        FROM fct_order_items GROUP BY 1)
SELECT coalesce(r.m, e.m) AS metric_time__month, r.total_revenue, e.total_expense,
       CAST(r.total_revenue - e.total_expense AS DECIMAL(38,2)) AS total_profit
FROM r FULL OUTER JOIN e ON r.m = e.m""")
CUMULATIVE_REVENUE_TOTAL_SQL = star_sql(_SPINE + """
SELECT s.d AS metric_time, CAST(sum(f.gross_item_sales_amount) AS DECIMAL(38,2))
         AS cumulative_revenue_total
FROM spine s JOIN fct_orders f ON f.order_date <= s.d GROUP BY 1""")
CUMULATIVE_REVENUE_MONTH_START_SQL = star_sql(_SPINE + """
, c AS (SELECT s.d, CAST(sum(f.gross_item_sales_amount) AS DECIMAL(38,2)) AS v
        FROM spine s JOIN fct_orders f ON f.order_date <= s.d GROUP BY 1)
SELECT date_trunc('month', d)::DATE AS metric_time__month, arg_min(v, d) AS cumulative_revenue_total
FROM c GROUP BY 1""")
CUMULATIVE_REVENUE_TTM_BY_REGION_SQL = star_sql(_SPINE + """
, o AS (SELECT f.order_date, f.gross_item_sales_amount, c.region AS customer_region
        FROM fct_orders f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key)
SELECT s.d AS metric_time, o.customer_region,
       CAST(sum(o.gross_item_sales_amount) AS DECIMAL(38,2)) AS cumulative_revenue_ttm
FROM spine s JOIN o ON o.order_date <= s.d AND o.order_date > CAST(s.d - INTERVAL 12 MONTH AS DATE)
GROUP BY 1, 2""")
WEEKLY_CUSTOMERS_SQL = star_sql(_SPINE + """
SELECT s.d AS metric_time, count(DISTINCT f.customer_key) AS weekly_customers
FROM spine s JOIN fct_orders f ON f.order_date <= s.d AND f.order_date > s.d - 7
GROUP BY 1""")
MONTHLY_CUSTOMERS_SQL = star_sql(_SPINE + """
SELECT s.d AS metric_time, count(DISTINCT f.customer_key) AS monthly_customers
FROM spine s JOIN fct_orders f
  ON f.order_date <= s.d AND f.order_date > CAST(s.d - INTERVAL 1 MONTH AS DATE)
GROUP BY 1""")
EXPORT_MONTHLY_REVENUE_SUMMARY_SQL = star_sql("""
SELECT date_trunc('month', order_date)::DATE AS metric_time__month, status_code AS order__status_code,
       CAST(sum(gross_item_sales_amount) AS DECIMAL(38,2)) AS total_revenue,
       count(DISTINCT customer_key) AS total_customers,
       CAST(sum(gross_item_sales_amount) AS DOUBLE) / nullif(count(DISTINCT customer_key), 0)
         AS average_revenue_per_customer
FROM fct_orders WHERE order_date >= DATE '2024-01-01' GROUP BY 1, 2""")
EXPORT_SALES_METRICS_BY_REGION_SQL = star_sql("""
, r AS (SELECT f.order_date AS d, c.region, c.nation,
               CAST(sum(f.gross_item_sales_amount) AS DECIMAL(38,2)) AS total_revenue
        FROM fct_orders f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
        GROUP BY 1, 2, 3),
  e AS (SELECT f.order_date AS d, c.region, c.nation, sum(f.supplier_cost) AS total_expense
        FROM fct_order_items f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
        GROUP BY 1, 2, 3)
SELECT coalesce(r.d, e.d) AS metric_time__day, coalesce(r.region, e.region) AS customer__region,
       coalesce(r.nation, e.nation) AS customer__nation, r.total_revenue, e.total_expense,
       CAST(r.total_revenue - e.total_expense AS DECIMAL(38,2)) AS total_profit
FROM r FULL OUTER JOIN e
  ON r.d = e.d AND r.region IS NOT DISTINCT FROM e.region
 AND r.nation IS NOT DISTINCT FROM e.nation""")
EXPORT_CUMULATIVE_REVENUE_SQL = star_sql(_SPINE + """
SELECT s.d AS metric_time__day, CAST(sum(f.gross_item_sales_amount) AS DECIMAL(38,2))
         AS cumulative_revenue_ttm
FROM spine s JOIN fct_orders f
  ON f.order_date <= s.d AND f.order_date > CAST(s.d - INTERVAL 12 MONTH AS DATE)
GROUP BY 1""")
CUMULATIVE_METRICS_BY_DIMENSION_SQL = star_sql("""
, spine AS (
  SELECT CAST(unnest(generate_series(CAST(max(order_date) - INTERVAL 5 YEAR AS TIMESTAMP),
    CAST(max(order_date) + 29 AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d FROM fct_orders
), o AS (
  SELECT f.order_date, f.customer_key, f.gross_item_sales_amount AS gross,
         unnest([{'n': 'customer_region', 'v': c.region}, {'n': 'customer_nation', 'v': c.nation},
                 {'n': 'customer_market_segment', 'v': c.market_segment},
                 {'n': 'order_status_code', 'v': f.status_code}]) AS s
  FROM fct_orders f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
)
SELECT d AS metric_time, s.n AS dimension_name, s.v AS dimension_value,
       CAST(sum(gross) AS DECIMAL(38,2)) AS cumulative_revenue_total,
       CAST(sum(gross) FILTER (WHERE order_date > CAST(d - INTERVAL 12 MONTH AS DATE))
         AS DECIMAL(38,2)) AS cumulative_revenue_ttm,
       CASE WHEN max(order_date) > d - 7
         THEN count(DISTINCT customer_key) FILTER (WHERE order_date > d - 7) END AS weekly_customers,
       CASE WHEN max(order_date) > CAST(d - INTERVAL 1 MONTH AS DATE)
         THEN count(DISTINCT customer_key)
              FILTER (WHERE order_date > CAST(d - INTERVAL 1 MONTH AS DATE)) END AS monthly_customers
FROM spine JOIN o ON order_date <= d GROUP BY d, s.n, s.v""")
