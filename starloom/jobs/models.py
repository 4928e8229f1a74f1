"""Jobs that build one model of the star schema from a folder of raw tables.

Each job takes ``(spark, location)`` and returns the model. Jobs whose model is published
check its contract first and store it as a table in the warehouse folder, then return the
stored table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.context import StarModels, replace_named_table
from starloom.jobs.oracle import star_sql
from starloom.operators.contracts import CONTRACTS, enforce_contract, width_counts
from starloom.operators.storage import publish_view
from starloom.plans.marts import offer_stored_lines, price_offered_lines

log = logging.getLogger(__name__)

# Catalog schema of the stored models.
MODEL_SCHEMA = "star_schema"
# Stored orders, lines and facts are split by order, so that they meet and are summed per order without a shuffle.
BUCKETED_BY = {"stg_orders": "order_key", "stg_line_items": "order_key", "int_order_items": "order_key",
               "fct_orders": "order_key", "fct_order_items": "order_key"}
LINE_ORDER = ["order_date", "order_item_key"]


def publish_model(spark: SparkSession, name: str, df: DataFrame, sort_by=None,
                  contract: str | None = None, check_widths: bool = False, complete=None,
                  dealt: bool = False) -> DataFrame:
    """Check the contract (if any), replace the stored table and expose it as a view.

    ``complete``, if given, turns ``df`` into the model after the shuffle that deals out its rows. Rows
    that are ``dealt`` out by the model's bucket column already take no such shuffle.

    The table is replaced by committing a new version beside the old one, so readers always
    see a whole table, and a stop mid-write leaves the previous version in place.
    """
    def model(rows: DataFrame) -> DataFrame:
        rows = complete(rows) if complete else rows
        return enforce_contract(rows, CONTRACTS[contract]) if contract else rows

    stored = replace_named_table(spark, MODEL_SCHEMA, name, df, sort_by, BUCKETED_BY.get(name), model, dealt)
    if contract and check_widths:
        # Overlong text is only reported, so the stored columns serve and the model runs once.
        for row in width_counts(stored, CONTRACTS[contract]).filter("n_records > 0").collect():
            log.warning("%s.%s: %d values %s", name, row.column_name, row.n_records, row.detail)
    publish_view(stored, name)
    return stored


def to_publish(models: StarModels, attribute: str, stored_lines: bool = False) -> dict:
    """A model as ``publish_model`` takes it.

    Staged orders and lines, order lines and the order fact come from steps by order, which dealt them
    out already. So does the line fact if the order lines are read from their table (``stored_lines``);
    otherwise it is priced only once its rows are dealt out.
    """
    if attribute in ("stg_orders", "stg_line_items", "order_items", "fct_orders"):
        return {"df": getattr(models, attribute), "dealt": True}
    if attribute == "fct_order_items" and stored_lines and attribute not in models.__dict__:
        buckets = int(models.spark.conf.get("spark.sql.shuffle.partitions"))
        return {"df": offer_stored_lines(models.order_items, models.part_suppliers_v2, buckets), "dealt": True}
    if attribute == "fct_order_items" and attribute not in models.__dict__:
        return {"df": models.offered_lines, "complete": price_offered_lines}
    return {"df": getattr(models, attribute)}


# Staging: exposed as views, not stored.
def _staged(spark, location, name):
    df = getattr(StarModels(spark, location), name)
    publish_view(df, name)
    return df


def stage_regions(spark: SparkSession, location: str) -> DataFrame:
    return _staged(spark, location, "stg_regions")


def stage_nations(spark: SparkSession, location: str) -> DataFrame:
    return _staged(spark, location, "stg_nations")


def stage_customers(spark: SparkSession, location: str) -> DataFrame:
    return _staged(spark, location, "stg_customers")


def stage_suppliers(spark: SparkSession, location: str) -> DataFrame:
    return _staged(spark, location, "stg_suppliers")


def stage_parts(spark: SparkSession, location: str) -> DataFrame:
    return _staged(spark, location, "stg_parts")


def stage_part_suppliers(spark: SparkSession, location: str) -> DataFrame:
    return _staged(spark, location, "stg_part_suppliers")


def stage_orders(spark: SparkSession, location: str) -> DataFrame:
    return _staged(spark, location, "stg_orders")


def stage_line_items(spark: SparkSession, location: str) -> DataFrame:
    return _staged(spark, location, "stg_line_items")


STAGE_REGIONS_SQL = star_sql("SELECT * FROM stg_regions")
STAGE_NATIONS_SQL = star_sql("SELECT * FROM stg_nations")
STAGE_CUSTOMERS_SQL = star_sql("SELECT * FROM stg_customers")
STAGE_SUPPLIERS_SQL = star_sql("SELECT * FROM stg_suppliers")
STAGE_PARTS_SQL = star_sql("SELECT * FROM stg_parts")
STAGE_PART_SUPPLIERS_SQL = star_sql("SELECT * FROM stg_part_suppliers")
STAGE_ORDERS_SQL = star_sql("SELECT * FROM stg_orders")
STAGE_LINE_ITEMS_SQL = star_sql("SELECT * FROM stg_line_items")


# Intermediate models.
def order_items(spark: SparkSession, location: str) -> DataFrame:
    """Priced current lines of current orders."""
    return publish_model(spark, "int_order_items", **to_publish(StarModels(spark, location), "order_items"),
                         sort_by=LINE_ORDER)


def customer_flags(spark: SparkSession, location: str) -> DataFrame:
    return publish_model(spark, "int_customer_flags", StarModels(spark, location).customer_flags)


def customer_tiers(spark: SparkSession, location: str) -> DataFrame:
    return publish_model(spark, "int_customer_tier", StarModels(spark, location).customer_tiers)


def _publish_part_suppliers(spark: SparkSession, models: StarModels) -> dict[str, DataFrame]:
    """Store both versions side by side; the unversioned name serves version 2."""
    v1 = publish_model(spark, "int_part_suppliers_v1", models.part_suppliers_v1,
                       contract="int_part_suppliers_v1")
    v2 = publish_model(spark, "int_part_suppliers_v2", models.part_suppliers_v2,
                       contract="int_part_suppliers_v2")
    publish_view(v2, "int_part_suppliers")
    return {"v1": v1, "v2": v2}


def part_suppliers_v1(spark: SparkSession, location: str) -> DataFrame:
    return _publish_part_suppliers(spark, StarModels(spark, location))["v1"]


def part_suppliers_v2(spark: SparkSession, location: str) -> DataFrame:
    return _publish_part_suppliers(spark, StarModels(spark, location))["v2"]


ORDER_ITEMS_SQL = star_sql("SELECT * FROM order_items")
CUSTOMER_FLAGS_SQL = star_sql("SELECT * FROM customer_flags")
CUSTOMER_TIERS_SQL = star_sql("SELECT * FROM customer_tiers")
PART_SUPPLIERS_V1_SQL = star_sql("SELECT * FROM part_suppliers_v1")
PART_SUPPLIERS_V2_SQL = star_sql("SELECT * FROM part_suppliers_v2")


# Dimensions and facts.
def dim_customers(spark: SparkSession, location: str) -> DataFrame:
    return publish_model(spark, "dim_customers", StarModels(spark, location).dim_customers,
                         sort_by=["customer_key"], contract="dim_customers", check_widths=True)


def dim_suppliers(spark: SparkSession, location: str) -> DataFrame:
    return publish_model(spark, "dim_suppliers", StarModels(spark, location).dim_suppliers,
                         contract="dim_suppliers", check_widths=True)


def dim_parts(spark: SparkSession, location: str) -> DataFrame:
    return publish_model(spark, "dim_parts", StarModels(spark, location).dim_parts,
                         sort_by=["part_key"])


def fct_order_items(spark: SparkSession, location: str) -> DataFrame:
    return publish_model(spark, "fct_order_items", **to_publish(StarModels(spark, location), "fct_order_items"),
                         sort_by=["order_date", "order_item_key"],
                         contract="fct_order_items")


def fct_orders(spark: SparkSession, location: str) -> DataFrame:
    return publish_model(spark, "fct_orders", **to_publish(StarModels(spark, location), "fct_orders"),
                         sort_by=["order_date", "order_key"], contract="fct_orders")


DIM_CUSTOMERS_SQL = star_sql("SELECT * FROM dim_customers")
DIM_SUPPLIERS_SQL = star_sql("SELECT * FROM dim_suppliers")
DIM_PARTS_SQL = star_sql(
    "SELECT part_key, manufacturer, name, brand, type, size, container, retail_price FROM stg_parts")
FCT_ORDER_ITEMS_SQL = star_sql("SELECT * FROM fct_order_items")
FCT_ORDERS_SQL = star_sql("SELECT * FROM fct_orders")


# Aggregates of the line fact.
def agg_customer_orders(spark: SparkSession, location: str) -> DataFrame:
    return publish_model(spark, "fct_agg_customer_orders",
                         StarModels(spark, location).agg_customer_orders)


def agg_supplier_orders(spark: SparkSession, location: str) -> DataFrame:
    return publish_model(spark, "fct_agg_supplier_orders",
                         StarModels(spark, location).agg_supplier_orders)


def agg_monthly_gross_revenue(spark: SparkSession, location: str) -> DataFrame:
    return publish_model(spark, "fct_agg_monthly_gross_revenue",
                         StarModels(spark, location).agg_monthly_gross_revenue)


def agg_returned_orders_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Stored newest month first; the returned frame keeps that order."""
    stored = publish_model(spark, "fct_agg_returned_orders_by_month",
                           StarModels(spark, location).agg_returned_orders_by_month)
    return stored.orderBy(stored.order_month.desc())


AGG_CUSTOMER_ORDERS_SQL = star_sql("""
SELECT c.customer_key, c.name AS customer_name, c.nation, c.region, c.market_segment,
       count(DISTINCT f.order_key) AS total_orders, count(*) AS total_order_items,
       sum(f.gross_item_sales_amount) AS total_gross_sales,
       sum(f.net_item_sales_amount) AS total_net_sales,
       CAST(count(*) FILTER (WHERE f.is_return) AS BIGINT) AS total_returns,
       CAST(sum(f.gross_item_sales_amount) AS DOUBLE) / count(f.gross_item_sales_amount)
         AS avg_order_item_value
FROM fct_order_items f JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY ALL
""")
AGG_SUPPLIER_ORDERS_SQL = star_sql("""
SELECT s.supplier_key, s.supplier_name, s.nation, s.region,
       count(DISTINCT f.order_key) AS total_orders, count(*) AS total_order_items,
       sum(f.gross_item_sales_amount) AS total_gross_sales,
       sum(f.net_item_sales_amount) AS total_net_sales,
       CAST(sum(f.supplier_cost * f.quantity) AS DECIMAL(38,2)) AS total_supplier_cost,
       CAST(sum(f.gross_item_sales_amount) - sum(f.supplier_cost * f.quantity) AS DECIMAL(38,2))
         AS gross_margin
FROM fct_order_items f JOIN dim_suppliers s ON f.supplier_key = s.supplier_key
GROUP BY ALL
""")
AGG_MONTHLY_GROSS_REVENUE_SQL = star_sql("""
SELECT date_trunc('month', order_date)::DATE AS order_month,
       sum(gross_item_sales_amount) AS gross_revenue
FROM fct_order_items GROUP BY 1
""")
AGG_RETURNED_ORDERS_BY_MONTH_SQL = star_sql("""
SELECT date_trunc('month', order_date)::DATE AS order_month,
       CAST(count(*) FILTER (WHERE is_return) AS BIGINT) AS returned_orders,
       CAST(count(*) FILTER (WHERE is_return) AS DOUBLE) / count(*) AS return_rate,
       count(*) AS row_count
FROM fct_order_items GROUP BY 1 ORDER BY 1 DESC
""")
