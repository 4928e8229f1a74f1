"""Reference SQL (DuckDB dialect) for the models, written independently of the Spark code.

``STAR_CTES`` states every model as a common table expression over the raw tables, registered
as views under their own names. Queries append a final SELECT to it. Money rounding uses
integer arithmetic where DuckDB would otherwise divide decimals as doubles.
"""

STAR_CTES = """
WITH cur_orders AS (
  SELECT * FROM raw_orders
  QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY loaded_at DESC) = 1
), cur_lines AS (
  SELECT * FROM raw_lineitem
  QUALIFY row_number() OVER (PARTITION BY l_orderkey, l_linenumber ORDER BY loaded_at DESC) = 1
), stg_regions AS (
  SELECT r_regionkey AS region_key, r_name AS name, r_comment AS comment FROM raw_region
), stg_nations AS (
  SELECT n_nationkey AS nation_key, n_name AS name, n_regionkey AS region_key,
         n_comment AS comment FROM raw_nation
), stg_customers AS (
  SELECT c_custkey AS customer_key, c_name AS name, c_address AS address,
         c_nationkey AS nation_key, c_phone AS phone_number,
         CAST(c_acctbal AS DECIMAL(12,2)) AS account_balance, c_mktsegment AS market_segment,
         c_comment AS comment FROM raw_customer
), stg_suppliers AS (
  SELECT s_suppkey AS supplier_key, s_name AS supplier_name, s_address AS supplier_address,
         s_nationkey AS nation_key, s_phone AS phone_number,
         CAST(s_acctbal AS DECIMAL(12,2)) AS account_balance, s_comment AS comment
  FROM raw_supplier
), stg_parts AS (
  SELECT p_partkey AS part_key, p_name AS name, p_mfgr AS manufacturer, p_brand AS brand,
         p_type AS type, CAST(p_size AS BIGINT) AS size, p_container AS container,
         CAST(p_retailprice AS DECIMAL(12,2)) AS retail_price, p_comment AS comment
  FROM raw_part
), stg_part_suppliers AS (
  SELECT md5(CAST(ps_partkey AS VARCHAR) || '-' || CAST(ps_suppkey AS VARCHAR)) AS part_supplier_key,
         ps_partkey AS part_key, ps_suppkey AS supplier_key,
         CAST(ps_availqty AS BIGINT) AS available_quantity,
         CAST(ps_supplycost AS DECIMAL(12,2)) AS cost, ps_comment AS comment
  FROM raw_partsupp
), stg_orders AS (
  SELECT o_orderkey AS order_key, o_custkey AS customer_key, o_orderstatus AS status_code,
         CASE o_orderstatus WHEN 'O' THEN 'open' WHEN 'F' THEN 'fulfilled' ELSE 'unknown' END
           AS status_label,
         CAST(o_totalprice AS DECIMAL(12,2)) AS total_price, o_orderdate AS order_date,
         o_ordertime AS order_time, o_orderpriority AS priority_code,
         CASE o_orderpriority WHEN '1-URGENT' THEN 'P0' WHEN '2-HIGH' THEN 'P1'
              WHEN '3-MEDIUM' THEN 'P2' WHEN '5-LOW' THEN 'P4' END AS priority_label,
         CASE WHEN o_orderpriority IS NULL THEN NULL
              ELSE o_orderpriority IN ('1-URGENT', '2-HIGH') END AS is_high_priority,
         o_clerk AS clerk_name, CAST(o_shippriority AS BIGINT) AS ship_priority,
         o_comment AS comment
  FROM cur_orders
), stg_line_items AS (
  SELECT md5(CAST(l_orderkey AS VARCHAR) || '-' || CAST(l_linenumber AS VARCHAR)) AS order_item_key,
         l_orderkey AS order_key, l_partkey AS part_key, l_suppkey AS supplier_key,
         CAST(l_linenumber AS BIGINT) AS line_number, CAST(l_quantity AS BIGINT) AS quantity,
         l_extendedprice AS extended_price, l_discount AS discount_percentage, l_tax AS tax_rate,
         CASE l_returnflag WHEN 'R' THEN 'returned' WHEN 'A' THEN 'accepted' ELSE 'unknown' END
           AS return_flag,
         coalesce(l_returnflag, '') <> 'A' AS is_return,
         CASE l_linestatus WHEN 'P' THEN 'returned' WHEN 'F' THEN 'billed'
              WHEN 'O' THEN 'shipped' END AS status_code,
         l_shipdate AS ship_date, l_commitdate AS commit_date, l_receiptdate AS receipt_date,
         l_shipinstruct AS ship_instructions, l_shipmode AS ship_mode, l_comment AS comment
  FROM cur_lines
), priced_1 AS (
  SELECT l.order_item_key, l.order_key, o.customer_key, l.part_key, l.supplier_key,
         o.order_date, o.status_code AS order_status_code, l.is_return, l.line_number,
         l.status_code AS order_item_status_code, l.ship_date, l.commit_date, l.receipt_date,
         l.ship_mode, l.extended_price, l.quantity,
         CASE WHEN l.quantity <> 0 THEN CAST(
           ((CAST(round(l.extended_price * 100) AS HUGEINT) * 20 + l.quantity) // (2 * l.quantity))
           AS DECIMAL(18,0)) / 1000 END AS base_raw,
         l.discount_percentage, l.tax_rate
  FROM stg_line_items l JOIN stg_orders o ON l.order_key = o.order_key
), priced_2 AS (
  SELECT *, CAST(base_raw AS DECIMAL(16,3)) AS base_price,
         CAST(extended_price * (1 - discount_percentage) AS DECIMAL(16,3))
           AS discounted_item_sales_amount,
         CAST(-extended_price * discount_percentage AS DECIMAL(16,3)) AS item_discount_amount
  FROM priced_1
), priced_3 AS (
  SELECT *, CAST(base_price * (1 - discount_percentage) AS DECIMAL(16,3)) AS discounted_price,
         CAST((extended_price + item_discount_amount) * tax_rate AS DECIMAL(16,3))
           AS item_tax_amount
  FROM priced_2
), order_items AS (
  SELECT order_item_key, order_key, customer_key, part_key, supplier_key, order_date,
         order_status_code, is_return, line_number, order_item_status_code, ship_date,
         commit_date, receipt_date, ship_mode, extended_price, quantity, base_price,
         discount_percentage, discounted_price, extended_price AS gross_item_sales_amount,
         discounted_item_sales_amount, item_discount_amount, tax_rate, item_tax_amount,
         CAST(extended_price + item_discount_amount + item_tax_amount AS DECIMAL(16,3))
           AS net_item_sales_amount
  FROM priced_3
), customer_value AS (
  SELECT o.customer_key, sum(o.total_price) AS order_value
  FROM stg_orders o WHERE o.customer_key IN (SELECT customer_key FROM stg_customers)
  GROUP BY o.customer_key
), customer_flags AS (
  SELECT customer_key, CAST(coalesce(order_value, 0) AS DECIMAL(24,2)) AS lifetime_value,
         CASE WHEN coalesce(order_value, 0) > 3000000 THEN 'Y' ELSE 'N' END AS is_high_value,
         CASE WHEN coalesce(order_value, 0) BETWEEN 1000000 AND 2999999 THEN 'Y' ELSE 'N' END
           AS is_mid_value,
         CASE WHEN coalesce(order_value, 0) BETWEEN 0 AND 999999 THEN 'Y' ELSE 'N' END
           AS is_low_value
  FROM customer_value
), customer_tiers AS (
  SELECT customer_key, CAST(order_value AS DECIMAL(24,2)) AS lifetime_value,
         CASE WHEN order_value <= 200000 THEN 'tier1'
              WHEN order_value > 2000000 THEN 'tier2'
              WHEN order_value BETWEEN 1000000 AND 1999999 THEN 'tier3'
              WHEN order_value BETWEEN 0 AND 999999 THEN 'tier4' END AS tier_name
  FROM customer_value
), part_suppliers_v1 AS (
  SELECT ps.part_supplier_key, ps.part_key, p.name AS part_name, p.manufacturer, p.brand,
         p.type AS part_type, p.size AS part_size, p.container, p.retail_price,
         ps.supplier_key, s.supplier_name, s.supplier_address, s.phone_number,
         s.account_balance, s.nation_key, ps.available_quantity, ps.cost
  FROM stg_part_suppliers ps JOIN stg_parts p ON ps.part_key = p.part_key
  JOIN stg_suppliers s ON ps.supplier_key = s.supplier_key
), part_suppliers_v2 AS (
  SELECT part_supplier_key, part_key, part_name, manufacturer, brand, part_type, part_size,
         retail_price, supplier_key, supplier_name, supplier_address, phone_number,
         account_balance, nation_key, available_quantity, cost,
         CAST(available_quantity * cost AS DECIMAL(38,2)) AS total_inventory_value,
         CAST(retail_price - cost AS DECIMAL(13,2)) AS supply_margin,
         CASE WHEN available_quantity = 0 THEN 'Out of Stock'
              WHEN available_quantity < 100 THEN 'Low Stock'
              WHEN available_quantity < 500 THEN 'Normal Stock' ELSE 'High Stock' END
           AS stock_status
  FROM part_suppliers_v1
), geography AS (
  SELECT n.nation_key, n.name AS nation, r.name AS region
  FROM stg_nations n JOIN stg_regions r ON n.region_key = r.region_key
), dim_customers AS (
  SELECT c.customer_key, c.name, c.address, g.nation, g.region, c.phone_number,
         c.account_balance, c.market_segment, f.lifetime_value, t.tier_name,
         f.is_high_value, f.is_mid_value, f.is_low_value
  FROM stg_customers c JOIN geography g ON c.nation_key = g.nation_key
  LEFT JOIN customer_flags f ON c.customer_key = f.customer_key
  LEFT JOIN customer_tiers t ON c.customer_key = t.customer_key
), dim_suppliers AS (
  SELECT s.supplier_key, s.supplier_name, s.supplier_address, g.nation, g.region,
         s.phone_number, s.account_balance
  FROM stg_suppliers s JOIN geography g ON s.nation_key = g.nation_key
), fct_order_items AS (
  SELECT i.order_item_key, i.order_key, i.order_date, i.customer_key, i.part_key,
         i.supplier_key, i.order_item_status_code, i.is_return, i.line_number, i.ship_date,
         i.commit_date, i.receipt_date, i.ship_mode, ps.cost AS supplier_cost, i.base_price,
         i.discount_percentage, i.discounted_price, i.tax_rate, ps.nation_key,
         CAST(1 AS INTEGER) AS order_item_count, i.quantity, i.gross_item_sales_amount,
         i.item_discount_amount, i.item_tax_amount, i.net_item_sales_amount,
         i.discounted_item_sales_amount
  FROM order_items i JOIN part_suppliers_v2 ps
    ON i.part_key = ps.part_key AND i.supplier_key = ps.supplier_key
), fct_orders AS (
  SELECT o.order_key, o.order_date, o.order_time, o.customer_key, o.status_code,
         o.status_label, o.priority_code, o.priority_label, o.is_high_priority, o.clerk_name,
         o.ship_priority, CAST(1 AS INTEGER) AS order_count, a.return_count,
         a.gross_item_sales_amount, a.item_discount_amount, a.item_tax_amount,
         a.net_item_sales_amount
  FROM stg_orders o JOIN (
    SELECT order_key, CAST(count(*) FILTER (WHERE is_return) AS BIGINT) AS return_count,
           CAST(sum(gross_item_sales_amount) AS DECIMAL(28,2)) AS gross_item_sales_amount,
           CAST(sum(item_discount_amount) AS DECIMAL(28,3)) AS item_discount_amount,
           CAST(sum(item_tax_amount) AS DECIMAL(28,3)) AS item_tax_amount,
           CAST(sum(net_item_sales_amount) AS DECIMAL(28,3)) AS net_item_sales_amount
    FROM order_items GROUP BY order_key) a ON o.order_key = a.order_key
)
"""


def star_sql(select: str) -> str:
    """A query over the model CTEs."""
    return STAR_CTES + select


def landed_before(sql: str, cut: str) -> str:
    """The same query over the orders and lines that had landed before ``cut``."""
    for table in ("raw_orders", "raw_lineitem"):
        sql = sql.replace(f"FROM {table}", f"FROM (FROM {table} WHERE loaded_at < TIMESTAMP '{cut}')")
    return sql
