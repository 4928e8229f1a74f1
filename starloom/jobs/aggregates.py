"""Fact aggregates that follow the order change feed without a full rebuild."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.context import StarModels, warehouse_dir
from starloom.jobs.loads import REVISED_ORDERS
from starloom.jobs.oracle import star_sql
from starloom.operators.storage import RunTable
from starloom.plans import marts
from starloom.plans.aggregates import add_up, aggregate_rows, group_sums
from starloom.plans.intermediate import order_items
from starloom.plans.revisions import latest_revisions
from starloom.plans.staging import stage_line_rows, stage_orders_rows
from starloom.sources.current import current_lines, current_orders

FULL_BUILD, CHANGES = 1, 2


def change_of_sums(models: StarModels) -> DataFrame:
    """What the change feed takes from and adds to each group, from the lines of revised orders only."""
    latest = latest_revisions(models.raw("order_revisions"))
    revised = latest.select("o_orderkey")
    before = current_orders(models.raw("raw_orders").join(revised, "o_orderkey", "left_semi"))
    lines = stage_line_rows(current_lines(models.raw("raw_lineitem").join(
        revised.select(F.col("o_orderkey").alias("l_orderkey")), "l_orderkey", "left_semi")))
    sums = [group_sums(marts.fct_order_items(order_items(stage_orders_rows(orders), lines), models.part_suppliers_v2),
                       models.dim_customers, models.dim_suppliers)
            for orders in (latest.where("op <> 'D'"), before)]
    return add_up([(1, sums[0]), (-1, sums[1])])


def refresh_aggregates_from_changes(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """The four fact aggregates after the order change feed, one row per aggregate and group.

    They are kept as sums in a table of two runs: the full build, and the change made by the whole
    feed so far. Each is written in one step. Running the job again in the same folder with a feed
    that grew, or that did not, replaces only the second.
    """
    root = root or f"{warehouse_dir(spark)}/runs/aggregates-{uuid.uuid4().hex[:12]}"
    table, models = RunTable(spark, f"{root}/aggregate_sums"), StarModels(spark, location)
    if FULL_BUILD not in table.runs():
        table.write(group_sums(models.fct_order_items, models.dim_customers, models.dim_suppliers), FULL_BUILD)
    table.write(change_of_sums(models), CHANGES)
    return aggregate_rows(add_up([(1, table.read())]))


REFRESH_AGGREGATES_FROM_CHANGES_SQL = star_sql("""
SELECT 'fct_agg_customer_orders' AS model_name, CAST(customer_key AS VARCHAR) AS group_key,
       count(DISTINCT order_key) AS total_orders, count(*) AS total_order_items,
       CAST(sum(gross_item_sales_amount) AS DECIMAL(22,2)) AS total_gross_sales,
       CAST(sum(net_item_sales_amount) AS DECIMAL(26,3)) AS total_net_sales,
       CAST(NULL AS DECIMAL(38,2)) AS total_supplier_cost,
       count(*) FILTER (is_return) AS total_returns
FROM fct_order_items WHERE customer_key IN (SELECT customer_key FROM dim_customers) GROUP BY customer_key
UNION ALL
SELECT 'fct_agg_supplier_orders', CAST(supplier_key AS VARCHAR), count(DISTINCT order_key), count(*),
       sum(gross_item_sales_amount), sum(net_item_sales_amount), sum(supplier_cost * quantity), NULL
FROM fct_order_items WHERE supplier_key IN (SELECT supplier_key FROM dim_suppliers) GROUP BY supplier_key
UNION ALL
SELECT 'fct_agg_monthly_gross_revenue', strftime(date_trunc('month', order_date), '%Y-%m-%d'), NULL, NULL,
       sum(gross_item_sales_amount), NULL, NULL, NULL
FROM fct_order_items GROUP BY 2
UNION ALL
SELECT 'fct_agg_returned_orders_by_month', strftime(date_trunc('month', order_date), '%Y-%m-%d'), NULL,
       count(*), NULL, NULL, NULL, count(*) FILTER (is_return)
FROM fct_order_items GROUP BY 2""").replace("FROM raw_orders", "FROM revised_orders") \
    .replace("WITH ", REVISED_ORDERS.lstrip(), 1)
