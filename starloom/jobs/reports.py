"""Report jobs over the star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.context import SPINE_AS_OF, StarModels
from starloom.jobs.oracle import star_sql
from starloom.plans import customers, fulfilment, pulse, restatement
from starloom.plans import reports as r
from starloom.plans.intermediate import order_items

# First month whose end revenue is restated at.
RESTATED_FROM = dt.date(2020, 1, 1)
# Order lines whose pairs of parts one task counts; a line makes a few pairs.
LINES_A_TASK = 250_000


def revenue_by_customer_segment(spark: SparkSession, location: str) -> DataFrame:
    m = StarModels(spark, location)
    return r.revenue_by_customer_segment(m.fct_orders, m.dim_customers)


def business_pulse(spark: SparkSession, location: str) -> DataFrame:
    """Revenue, orders and customers for every time grain and combination of dimensions."""
    m = StarModels(spark, location)
    return pulse.business_pulse(m.fct_orders, m.dim_customers)


def customer_value_profile(spark: SparkSession, location: str) -> DataFrame:
    m = StarModels(spark, location)
    return r.customer_value_profile(m.dim_customers, m.agg_customer_orders)


def supplier_scorecard(spark: SparkSession, location: str) -> DataFrame:
    m = StarModels(spark, location)
    return r.supplier_scorecard(m.dim_suppliers, m.agg_supplier_orders, m.part_suppliers_v2)


def inventory_by_stock_status(spark: SparkSession, location: str) -> DataFrame:
    m = StarModels(spark, location)
    return r.inventory_by_stock_status(m.part_suppliers_v2, m.stg_nations)


def sales_by_ship_month_and_mode(spark: SparkSession, location: str) -> DataFrame:
    return r.sales_by_ship_month_and_mode(StarModels(spark, location).fct_order_items)


def line_sales_by_order_priority(spark: SparkSession, location: str,
                                 models: StarModels | None = None) -> DataFrame:
    m = models or StarModels(spark, location)
    return r.line_sales_by_order_priority(m.fct_order_items, m.fct_orders)


def supplier_revenue_by_balance_band(spark: SparkSession, location: str) -> DataFrame:
    m = StarModels(spark, location)
    return r.supplier_revenue_by_balance_band(m.fct_order_items, m.dim_suppliers)


def returns_by_supplier_nation_monthly(spark: SparkSession, location: str) -> DataFrame:
    m = StarModels(spark, location)
    return r.returns_by_supplier_nation_monthly(m.fct_order_items, m.stg_nations)


def profit_by_customer_region_monthly(spark: SparkSession, location: str) -> DataFrame:
    m = StarModels(spark, location)
    return r.profit_by_customer_region_monthly(m.fct_orders, m.fct_order_items, m.dim_customers)


def supplier_offer_coverage(spark: SparkSession, location: str) -> DataFrame:
    m = StarModels(spark, location)
    return r.supplier_offer_coverage(m.order_items, m.part_suppliers_v2)


def fulfilment_lag_by_ship_mode(spark: SparkSession, location: str) -> DataFrame:
    return r.fulfilment_lag_by_ship_mode(StarModels(spark, location).fct_order_items)


def sourcing_savings_by_part(spark: SparkSession, location: str) -> DataFrame:
    m = StarModels(spark, location)
    return r.sourcing_savings_by_part(m.fct_order_items, m.part_suppliers_v2)


def active_orders_by_supplier_region(spark: SparkSession, location: str) -> DataFrame:
    m = StarModels(spark, location)
    return r.active_orders_by_supplier_region(m.order_items, m.dim_suppliers, m.daily_spine)


def customer_order_gaps(spark: SparkSession, location: str) -> DataFrame:
    m = StarModels(spark, location)
    return customers.customer_order_gaps(m.fct_orders, m.dim_customers)


def customer_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    return customers.customer_cohort_retention(StarModels(spark, location).fct_orders)


def restate_monthly_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Revenue per order month as known at each month's end, up to the newest landed row."""
    m = StarModels(spark, location)
    orders, lines = m.raw("raw_orders"), m.raw("raw_lineitem")
    newest = orders.select("loaded_at").unionByName(lines.select("loaded_at")) \
        .agg(F.max("loaded_at")).first()[0] or RESTATED_FROM
    return restatement.restate_monthly_revenue(orders, lines, RESTATED_FROM, newest)


def allocate_stock_to_open_lines(spark: SparkSession, location: str) -> DataFrame:
    """The suppliers' stock promised to the lines still to be shipped."""
    m = StarModels(spark, location)
    return fulfilment.allocate_stock(m.fct_order_items, m.part_suppliers_v2, SPINE_AS_OF)


def suppliers_delaying_orders(spark: SparkSession, location: str) -> DataFrame:
    m = StarModels(spark, location)
    return fulfilment.suppliers_delaying_orders(m.order_items, m.dim_suppliers)


def returns_known_at_order(spark: SparkSession, location: str) -> DataFrame:
    m = StarModels(spark, location)
    lines = order_items(m.stg_orders, m.stg_line_items, line_extra=("return_flag",))
    return fulfilment.returns_known_at_order(lines)


def parts_bought_together(spark: SparkSession, location: str) -> DataFrame:
    models = StarModels(spark, location)
    tasks = max(-(-models.raw("raw_lineitem").count() // LINES_A_TASK),
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    return r.parts_bought_together(models.order_items, tasks)


_BALANCE_SEGMENT = """CASE WHEN c.customer_key IS NULL THEN NULL
     WHEN c.account_balance < 0 THEN 'Bad Debt' WHEN c.account_balance < 2500 THEN 'Low'
     WHEN c.account_balance < 7500 THEN 'Medium' ELSE 'High' END"""
_BALANCE_BAND = """CASE WHEN s.supplier_key IS NULL THEN NULL
     WHEN s.account_balance < 0 THEN 'Negative Balance' WHEN s.account_balance < 5000 THEN 'Low'
     WHEN s.account_balance < 15000 THEN 'Medium' ELSE 'High' END"""

REVENUE_BY_CUSTOMER_SEGMENT_SQL = star_sql(f"""
SELECT c.region AS customer__region, c.market_segment AS customer__market_segment,
       {_BALANCE_SEGMENT} AS balance_segment,
       CAST(sum(f.gross_item_sales_amount) AS DECIMAL(38,2)) AS total_revenue,
       count(DISTINCT f.customer_key) AS total_customers, count(*) AS order_count
FROM fct_orders f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY 1, 2, 3""")
CUSTOMER_VALUE_PROFILE_SQL = star_sql(f"""
, a AS (SELECT f.customer_key, count(DISTINCT f.order_key) AS total_orders,
               sum(f.net_item_sales_amount) AS total_net_sales,
               CAST(count(*) FILTER (WHERE f.is_return) AS BIGINT) AS total_returns
        FROM fct_order_items f JOIN dim_customers c ON f.customer_key = c.customer_key
        GROUP BY 1)
SELECT c.customer_key, c.region, c.market_segment, {_BALANCE_SEGMENT} AS balance_segment,
       c.lifetime_value, c.tier_name, c.is_high_value, coalesce(a.total_orders, 0) AS total_orders,
       a.total_net_sales, coalesce(a.total_returns, 0) AS total_returns
FROM dim_customers c LEFT JOIN a ON c.customer_key = a.customer_key""")
SUPPLIER_SCORECARD_SQL = star_sql(f"""
, a AS (SELECT f.supplier_key, count(DISTINCT f.order_key) AS total_orders,
               sum(f.net_item_sales_amount) AS total_net_sales,
               CAST(sum(f.gross_item_sales_amount) - sum(f.supplier_cost * f.quantity)
                    AS DECIMAL(38,2)) AS gross_margin
        FROM fct_order_items f GROUP BY 1),
  o AS (SELECT supplier_key, count(*) AS offer_count,
               count(*) FILTER (WHERE stock_status = 'Out of Stock') AS out_of_stock_offers,
               CAST(sum(total_inventory_value) AS DECIMAL(38,2)) AS inventory_value
        FROM part_suppliers_v2 GROUP BY 1)
SELECT s.supplier_key, s.region, {_BALANCE_BAND} AS balance_band,
       coalesce(a.total_orders, 0) AS total_orders, a.total_net_sales, a.gross_margin,
       coalesce(o.offer_count, 0) AS offer_count,
       coalesce(o.out_of_stock_offers, 0) AS out_of_stock_offers, o.inventory_value
FROM dim_suppliers s LEFT JOIN a ON s.supplier_key = a.supplier_key
LEFT JOIN o ON s.supplier_key = o.supplier_key""")
INVENTORY_BY_STOCK_STATUS_SQL = star_sql("""
SELECT n.name AS nation, p.stock_status, count(*) AS offer_count,
       CAST(sum(p.available_quantity) AS BIGINT) AS total_available_quantity,
       CAST(sum(p.total_inventory_value) AS DECIMAL(38,2)) AS total_inventory_value,
       CAST(sum(p.supply_margin) AS DOUBLE) / nullif(count(p.supply_margin), 0) AS avg_supply_margin
FROM part_suppliers_v2 p LEFT JOIN stg_nations n ON p.nation_key = n.nation_key
GROUP BY 1, 2""")
SALES_BY_SHIP_MONTH_AND_MODE_SQL = star_sql("""
SELECT date_trunc('month', ship_date)::DATE AS ship_month, ship_mode, count(*) AS line_count,
       sum(gross_item_sales_amount) AS total_gross_sales, sum(net_item_sales_amount) AS total_net_sales,
       count(*) FILTER (WHERE receipt_date > commit_date) AS late_deliveries,
       count(*) FILTER (WHERE is_return) AS returned_lines
FROM fct_order_items GROUP BY 1, 2""")
LINE_SALES_BY_ORDER_PRIORITY_SQL = star_sql("""
SELECT date_trunc('year', i.order_date)::DATE AS order_year, o.priority_label AS order_priority_label,
       o.status_label AS order_status_label,
       CAST(sum(i.net_item_sales_amount) AS DECIMAL(26,3)) AS total_supplier_revenue,
       CAST(sum(i.quantity) AS BIGINT) AS total_items_sold,
       count(*) FILTER (WHERE o.is_high_priority) AS high_priority_lines
FROM fct_order_items i LEFT JOIN fct_orders o ON i.order_key = o.order_key
GROUP BY 1, 2, 3""")
SUPPLIER_REVENUE_BY_BALANCE_BAND_SQL = star_sql(f"""
SELECT s.region AS supplier_region, {_BALANCE_BAND} AS balance_band,
       CAST(sum(f.net_item_sales_amount) AS DECIMAL(26,3)) AS total_supplier_revenue,
       CAST(sum(f.gross_item_sales_amount) AS DECIMAL(22,2)) AS total_supplier_gross_revenue,
       CAST(sum(f.supplier_cost) AS DECIMAL(22,2)) AS total_expense
FROM fct_order_items f LEFT JOIN dim_suppliers s ON f.supplier_key = s.supplier_key
GROUP BY 1, 2""")
RETURNS_BY_SUPPLIER_NATION_MONTHLY_SQL = star_sql("""
SELECT date_trunc('month', f.order_date)::DATE AS order_month, n.name AS supplier_nation,
       count(*) AS line_count, count(*) FILTER (WHERE f.is_return) AS returned_lines,
       CAST(count(*) FILTER (WHERE f.is_return) AS DOUBLE) / count(*) AS return_rate
FROM fct_order_items f LEFT JOIN stg_nations n ON f.nation_key = n.nation_key
GROUP BY 1, 2""")
PROFIT_BY_CUSTOMER_REGION_MONTHLY_SQL = star_sql("""
, r AS (SELECT date_trunc('month', f.order_date)::DATE AS m, c.region,
               CAST(sum(f.gross_item_sales_amount) AS DECIMAL(38,2)) AS total_revenue
        FROM fct_orders f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
        GROUP BY 1, 2),
  e AS (SELECT date_trunc('month', f.order_date)::DATE AS m, c.region,
               sum(f.supplier_cost) AS total_expense
        FROM fct_order_items f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
        GROUP BY 1, 2)
SELECT coalesce(r.m, e.m) AS metric_time__month, coalesce(r.region, e.region) AS customer__region,
       r.total_revenue, e.total_expense,
       CAST(r.total_revenue - e.total_expense AS DECIMAL(38,2)) AS total_profit
FROM r FULL OUTER JOIN e ON r.m = e.m AND r.region IS NOT DISTINCT FROM e.region""")
SUPPLIER_OFFER_COVERAGE_SQL = star_sql("""
SELECT i.supplier_key, count(*) AS order_lines,
       count(*) FILTER (WHERE o.part_key IS NOT NULL) AS lines_with_offer,
       count(*) FILTER (WHERE o.part_key IS NULL) AS lines_without_offer,
       CAST(count(*) FILTER (WHERE o.part_key IS NOT NULL) AS DOUBLE) / count(*) AS coverage
FROM order_items i
LEFT JOIN (SELECT DISTINCT supplier_key, part_key FROM part_suppliers_v2) o
  ON i.supplier_key = o.supplier_key AND i.part_key = o.part_key
GROUP BY 1""")
FULFILMENT_LAG_BY_SHIP_MODE_SQL = star_sql("""
SELECT date_trunc('month', ship_date)::DATE AS ship_month, ship_mode, count(*) AS line_count,
       avg(ship_date - order_date) AS avg_days_to_ship,
       count(receipt_date) AS received_lines,
       avg(receipt_date - ship_date) AS avg_days_to_receipt,
       count(*) FILTER (WHERE receipt_date > commit_date) AS late_lines,
       CAST(count(*) FILTER (WHERE receipt_date > commit_date) AS DOUBLE)
         / nullif(count(receipt_date), 0) AS late_share
FROM fct_order_items GROUP BY 1, 2""")
SOURCING_SAVINGS_BY_PART_SQL = star_sql("""
, best AS (SELECT part_key, supplier_key, cost FROM part_suppliers_v2 WHERE cost IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY part_key ORDER BY cost, supplier_key) = 1)
SELECT f.part_key, CAST(sum(f.quantity) AS BIGINT) AS quantity,
       CAST(sum(f.supplier_cost * f.quantity) AS DECIMAL(38,2)) AS actual_cost,
       any_value(b.supplier_key) AS cheapest_supplier_key,
       CAST(sum(b.cost * f.quantity) AS DECIMAL(38,2)) AS cheapest_cost,
       CAST(sum((f.supplier_cost - b.cost) * f.quantity) AS DECIMAL(38,2)) AS saving
FROM fct_order_items f JOIN best b ON f.part_key = b.part_key
WHERE f.supplier_cost IS NOT NULL GROUP BY 1""")
ACTIVE_ORDERS_BY_SUPPLIER_REGION_SQL = star_sql("""
, spine AS (SELECT CAST(range AS DATE) AS d
            FROM range(TIMESTAMP '2020-07-01', TIMESTAMP '2025-07-31', INTERVAL 1 DAY))
SELECT d AS metric_time, s.region AS supplier_region, count(DISTINCT i.order_key) AS active_orders,
       count(*) AS outstanding_lines,
       CAST(sum(i.gross_item_sales_amount) AS DECIMAL(38,2)) AS outstanding_amount
FROM spine JOIN order_items i ON i.order_date <= d AND coalesce(i.receipt_date > d, TRUE)
LEFT JOIN dim_suppliers s ON i.supplier_key = s.supplier_key GROUP BY 1, 2""")
CUSTOMER_ORDER_GAPS_SQL = star_sql("""
, steps AS (SELECT customer_key, lead(order_date) OVER w - order_date AS gap, row_number() OVER w AS nth
            FROM fct_orders WHERE customer_key IS NOT NULL
            WINDOW w AS (PARTITION BY customer_key ORDER BY order_date, order_key)),
  gaps AS (SELECT customer_key, count(*) AS order_count, avg(gap) AS mean_gap_days,
                  CAST(min(gap) AS INTEGER) AS shortest_gap_days,
                  CAST(max(gap) AS INTEGER) AS longest_gap_days,
                  coalesce(bool_or(gap <= 90) FILTER (WHERE nth = 1), FALSE) AS ordered_again_90d
           FROM steps GROUP BY 1)
SELECT g.customer_key, c.region AS customer_region, order_count, mean_gap_days, shortest_gap_days,
       longest_gap_days, ordered_again_90d,
       avg(CAST(ordered_again_90d AS INTEGER)) OVER (PARTITION BY c.region) AS region_reorder_share
FROM gaps g LEFT JOIN dim_customers c ON g.customer_key = c.customer_key""")
CUSTOMER_COHORT_RETENTION_SQL = star_sql("""
, o AS (SELECT customer_key, date_trunc('month', order_date) AS m, gross_item_sales_amount AS gross,
               date_trunc('month', min(order_date) OVER (PARTITION BY customer_key)) AS cohort
        FROM fct_orders WHERE customer_key IS NOT NULL),
  sizes AS (SELECT cohort, count(DISTINCT customer_key) AS n FROM o GROUP BY 1),
  grid AS (SELECT cohort, n, unnest(generate_series(0, date_diff('month', cohort,
                  (SELECT max(m) FROM o)))) AS k FROM sizes)
SELECT CAST(g.cohort AS DATE) AS cohort_month, CAST(k AS INTEGER) AS months_since,
       any_value(n) AS cohort_customers, count(DISTINCT o.customer_key) AS active_customers,
       count(DISTINCT o.customer_key) / any_value(n) AS retention_rate,
       CAST(coalesce(sum(o.gross), 0) AS DECIMAL(38,2)) AS revenue
FROM grid g LEFT JOIN o ON o.cohort = g.cohort AND date_diff('month', g.cohort, o.m) = k
GROUP BY 1, 2""")
# Written without the models above, as each month end has its own current rows.
RESTATE_MONTHLY_REVENUE_SQL = """
WITH landed AS (SELECT loaded_at FROM raw_orders UNION ALL SELECT loaded_at FROM raw_lineitem),
ends AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2020-02-01', date_trunc('month',
           (SELECT max(loaded_at) FROM landed)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS k),
o AS (SELECT k, o_orderkey, o_orderdate FROM ends JOIN raw_orders ON loaded_at < k
      QUALIFY row_number() OVER (PARTITION BY k, o_orderkey ORDER BY loaded_at DESC) = 1),
l AS (SELECT k, l_orderkey, l_extendedprice AS price, l_tax,
             CAST(-l_extendedprice * l_discount AS DECIMAL(16,3)) AS discount
      FROM ends JOIN raw_lineitem ON loaded_at < k
      QUALIFY row_number() OVER (PARTITION BY k, l_orderkey, l_linenumber ORDER BY loaded_at DESC) = 1),
known AS (
  SELECT o.k AS known_at, CAST(date_trunc('month', o_orderdate) AS DATE) AS order_month,
         count(*) AS line_count, CAST(coalesce(sum(price + discount
           + CAST((price + discount) * l_tax AS DECIMAL(16,3))), 0) AS DECIMAL(38,3)) AS net_revenue
  FROM o JOIN l ON o.k = l.k AND o_orderkey = l_orderkey GROUP BY 1, 2)
SELECT n.*, CAST(n.net_revenue - coalesce(p.net_revenue, 0) AS DECIMAL(38,3)) AS restated_by
FROM known n LEFT JOIN known p
  ON p.order_month = n.order_month AND p.known_at = CAST(n.known_at - INTERVAL 1 MONTH AS DATE)"""

BUSINESS_PULSE_SQL = star_sql(", placed AS (SELECT f.*, c.region, c.market_segment FROM fct_orders f "
                              "LEFT JOIN dim_customers c ON f.customer_key = c.customer_key) "
                              + " UNION ALL ".join(f"""
SELECT '{grain}' AS grain, CAST(date_trunc('{grain}', order_date) AS DATE) AS period_start,
       '{"+".join(names)}' AS slice, {"region" if "region" in names else "NULL"} AS region,
       {"market_segment" if "segment" in names else "NULL"} AS market_segment,
       {"status_code" if "status" in names else "NULL"} AS status_code, count(*) AS order_count,
       CAST(sum(gross_item_sales_amount) AS DECIMAL(38,2)) AS total_revenue,
       count(DISTINCT customer_key) AS total_customers,
       CAST(sum(gross_item_sales_amount) AS DOUBLE) / nullif(count(DISTINCT customer_key), 0)
         AS average_revenue_per_customer
FROM placed GROUP BY ALL""" for grain in pulse.PULSE_GRAINS for names in pulse.SLICES))
ALLOCATE_STOCK_TO_OPEN_LINES_SQL = star_sql("""
, demand AS (
  SELECT f.*, ps.available_quantity AS stock, coalesce(sum(f.quantity) OVER (
           PARTITION BY f.part_key, f.supplier_key ORDER BY f.ship_date, f.order_key, f.line_number
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS taken
  FROM fct_order_items f JOIN part_suppliers_v2 ps
    ON f.part_key = ps.part_key AND f.supplier_key = ps.supplier_key
  WHERE f.ship_date >= DATE '2025-07-01'
), served AS (
  SELECT *, CASE WHEN stock IS NULL THEN NULL WHEN stock <= taken THEN 0
                 WHEN stock - taken < quantity THEN stock - taken ELSE quantity END AS allocated
  FROM demand)
SELECT order_item_key, part_key, supplier_key, ship_date, quantity,
       CAST(allocated AS BIGINT) AS allocated_quantity,
       CAST(quantity - allocated AS BIGINT) AS short_quantity
FROM served""")
SUPPLIERS_DELAYING_ORDERS_SQL = star_sql(f"""
, late AS (SELECT DISTINCT order_key, supplier_key FROM order_items WHERE receipt_date > commit_date)
SELECT i.supplier_key, s.nation AS supplier_nation, s.region AS supplier_region,
       {_BALANCE_BAND} AS supplier_account_balance,
       count(DISTINCT i.order_key) AS total_orders,
       (SELECT count(*) FROM late l WHERE l.supplier_key = i.supplier_key) AS late_orders,
       (SELECT count(*) FROM late l WHERE l.supplier_key = i.supplier_key
          AND l.order_key IN (SELECT order_key FROM late GROUP BY 1 HAVING count(*) = 1)
          AND l.order_key IN (SELECT order_key FROM order_items GROUP BY 1
                              HAVING count(DISTINCT supplier_key) > 1)) AS solely_delayed_orders
FROM order_items i LEFT JOIN dim_suppliers s ON i.supplier_key = s.supplier_key
GROUP BY ALL""")
_KNOWN_RETURNS = ", ".join(
    f"""CASE WHEN i.{name}_key IS NOT NULL THEN (
      SELECT count(*) FROM known k WHERE k.{name}_key = i.{name}_key AND k.receipt_date < i.order_date
        AND k.order_item_key <> i.order_item_key {only}) END AS {name}_{column}"""
    for name in ("customer", "part", "supplier")
    for column, only in (("received", ""), ("returned", "AND k.return_flag = 'returned'")))
RETURNS_KNOWN_AT_ORDER_SQL = star_sql(f"""
, known AS (SELECT i.*, l.return_flag FROM order_items i JOIN stg_line_items l
            ON i.order_item_key = l.order_item_key WHERE l.return_flag IN ('returned', 'accepted'))
SELECT i.order_item_key, i.order_date, {_KNOWN_RETURNS} FROM order_items i""")
PARTS_BOUGHT_TOGETHER_SQL = star_sql("""
, b AS (SELECT DISTINCT order_key, part_key FROM order_items),
  p AS (SELECT part_key, count(*) AS n FROM b GROUP BY 1)
SELECT x.part_key, y.part_key AS other_part_key, count(*) AS shared_orders, any_value(p.n) AS part_orders,
       any_value(q.n) AS other_part_orders,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_key) FROM order_items) / (any_value(p.n) * any_value(q.n)) AS lift
FROM b x JOIN b y ON x.order_key = y.order_key AND x.part_key < y.part_key
JOIN p ON p.part_key = x.part_key JOIN p q ON q.part_key = y.part_key GROUP BY 1, 2""")
