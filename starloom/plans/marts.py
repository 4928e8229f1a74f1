"""Marts: dimensions, facts, time spines and the fact aggregates.

Dimension lookups (nation, region) are joined without hints: the planner broadcasts a side
only when its size is under the broadcast threshold and otherwise shuffles, so nothing that
grows with the data is ever broadcast unchecked. Facts are aggregated before they meet a
dimension wherever the grouping key is the dimension key.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import same_within, surrogate_key
from starloom.functions.times import ntz
from starloom.plans.intermediate import (
    PRICING_COLUMNS, customer_flags_from_value, customer_tiers_from_value, price_lines,
)

ACCOUNT_FIELDS = ["gross_item_sales_amount", "item_discount_amount", "item_tax_amount",
                  "net_item_sales_amount"]


def standard_account_fields(alias: str | None = None) -> list[str]:
    """The four money columns every fact carries, optionally qualified by a table alias."""
    return [f"{alias}.{c}" if alias else c for c in ACCOUNT_FIELDS]


def _geography(stg_nations: DataFrame, stg_regions: DataFrame) -> DataFrame:
    """nation_key -> nation and region names, for nations whose region exists."""
    regions = stg_regions.select("region_key", F.col("name").alias("region"))
    return (stg_nations.select("nation_key", F.col("name").alias("nation"), "region_key")
            .join(regions, "region_key", "inner").drop("region_key"))


DIM_CUSTOMER_COLUMNS = ["customer_key", "name", "address", "nation", "region", "phone_number",
                        "account_balance", "market_segment", "lifetime_value", "tier_name",
                        "is_high_value", "is_mid_value", "is_low_value"]


def dim_customers(stg_customers: DataFrame, stg_nations: DataFrame, stg_regions: DataFrame,
                  customer_value: DataFrame) -> DataFrame:
    """Customers with a known nation and region, their lifetime value, tier and flags.

    ``customer_value`` is one row per customer with orders (see ``customer_order_value``);
    flags and tier come from that one aggregate. Customers without orders keep nulls.
    """
    flags = customer_flags_from_value(customer_value)
    tiers = customer_tiers_from_value(customer_value).select("customer_key", "tier_name")
    value = flags.join(tiers, "customer_key", "inner")
    base = stg_customers.join(_geography(stg_nations, stg_regions), "nation_key", "inner")
    return base.join(value, "customer_key", "left").select(*DIM_CUSTOMER_COLUMNS)


def dim_suppliers(stg_suppliers: DataFrame, stg_nations: DataFrame,
                  stg_regions: DataFrame) -> DataFrame:
    """Suppliers with a known nation and region, with their names."""
    return (stg_suppliers.join(_geography(stg_nations, stg_regions), "nation_key", "inner")
            .select("supplier_key", "supplier_name", "supplier_address", "nation", "region",
                    "phone_number", "account_balance"))


def dim_parts(stg_parts: DataFrame) -> DataFrame:
    return stg_parts.select("part_key", "manufacturer", "name", "brand", "type", "size",
                            "container", "retail_price")


FCT_ORDER_ITEM_COLUMNS = [
    "order_item_key", "order_key", "order_date", "customer_key", "part_key", "supplier_key",
    "order_item_status_code", "is_return", "line_number", "ship_date", "commit_date",
    "receipt_date", "ship_mode", "supplier_cost", "base_price", "discount_percentage",
    "discounted_price", "tax_rate", "nation_key", "order_item_count", "quantity",
    *standard_account_fields(), "discounted_item_sales_amount",
]


def offered_lines(order_items: DataFrame, part_suppliers: DataFrame) -> DataFrame:
    """Lines that have a part-supplier offer, with its cost and the supplier's nation.

    The hashed key and the amounts are left out: they follow from other columns, and the key alone
    takes a third of the space in a shuffle. ``price_offered_lines`` adds them.
    """
    offers = part_suppliers.select("part_key", "supplier_key",
                                   F.col("cost").alias("supplier_cost"), "nation_key")
    lines = order_items.drop("order_item_key", "order_status_code", *PRICING_COLUMNS)
    return lines.join(offers, ["part_key", "supplier_key"], "inner")


def price_offered_lines(lines: DataFrame) -> DataFrame:
    """The order line fact from ``offered_lines``, with key and amounts."""
    return (price_lines(lines).withColumn("order_item_key", surrogate_key("order_key", "line_number"))
            .withColumn("order_item_count", F.lit(1))
            .select(*FCT_ORDER_ITEM_COLUMNS))


def fct_order_items(order_items: DataFrame, part_suppliers: DataFrame) -> DataFrame:
    """Priced lines that have a part-supplier offer, with its cost and the supplier's nation."""
    return price_offered_lines(offered_lines(order_items, part_suppliers))


def offer_stored_lines(order_items: DataFrame, part_suppliers: DataFrame, buckets: int) -> DataFrame:
    """The order line fact from stored lines that are split by order into ``buckets``.

    The lines stay where they are: only their keys travel to the offers, and only the cost and the
    supplier's nation travel back.
    """
    offers = part_suppliers.select("part_key", "supplier_key", F.col("cost").alias("supplier_cost"), "nation_key")
    found = (order_items.select("order_key", "line_number", "part_key", "supplier_key")
             .join(offers, ["part_key", "supplier_key"], "inner")
             .select(F.col("order_key").alias("offer_order"), F.col("line_number").alias("offer_line"),
                     "supplier_cost", "nation_key")
             .repartition(buckets, "offer_order"))
    same_line = (F.col("order_key") == F.col("offer_order")) & same_within(F.col("line_number"), F.col("offer_line"))
    return (order_items.join(found, same_line, "inner").withColumn("order_item_count", F.lit(1))
            .select(*FCT_ORDER_ITEM_COLUMNS))


FCT_ORDER_COLUMNS = [
    "order_key", "order_date", "order_time", "customer_key", "status_code", "status_label",
    "priority_code", "priority_label", "is_high_priority", "clerk_name", "ship_priority",
    "order_count", "return_count", *standard_account_fields(),
]


def fct_orders(stg_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders with at least one priced line, with line amounts summed and returns counted.

    Lines are summed per order before the join; both sides are then partitioned by
    ``order_key`` already, so the join adds no shuffle.
    """
    per_order = order_items.groupBy("order_key").agg(
        F.count_if(F.col("is_return")).cast("bigint").alias("return_count"),
        F.sum("gross_item_sales_amount").cast("decimal(28,2)").alias("gross_item_sales_amount"),
        F.sum("item_discount_amount").cast("decimal(28,3)").alias("item_discount_amount"),
        F.sum("item_tax_amount").cast("decimal(28,3)").alias("item_tax_amount"),
        F.sum("net_item_sales_amount").cast("decimal(28,3)").alias("net_item_sales_amount"))
    return (stg_orders.join(per_order, "order_key", "inner")
            .withColumn("order_count", F.lit(1))
            .select(*FCT_ORDER_COLUMNS))


def _spine_bounds(as_of: dt.date, years_back: int, days_ahead: int) -> tuple[dt.datetime, int]:
    start_month = as_of.month - 1 - 12 * years_back
    year, month = as_of.year + start_month // 12, start_month % 12 + 1
    day = min(as_of.day, calendar.monthrange(year, month)[1])
    start = dt.datetime(year, month, day)
    end = dt.datetime.combine(as_of, dt.time()) + dt.timedelta(days=days_ahead)
    return start, int((end - start).total_seconds() // 3600)


def time_spine_hourly(spark: SparkSession, as_of: dt.date, years_back: int = 5,
                      days_ahead: int = 30) -> DataFrame:
    """One ``date_hour`` per hour from ``years_back`` years before ``as_of`` up to, not
    including, ``days_ahead`` days after it."""
    start, hours = _spine_bounds(as_of, years_back, days_ahead)
    base = ntz(start)
    return spark.range(hours).select(
        (base + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("date_hour"))


def time_spine_daily(hourly: DataFrame) -> DataFrame:
    """The distinct days of an hourly spine."""
    return hourly.select(F.col("date_hour").cast("date").alias("date_day")).distinct()


def daily_spine(spark: SparkSession, as_of: dt.date, years_back: int = 5,
                days_ahead: int = 30) -> DataFrame:
    """The days of ``time_spine_daily`` built directly, one row per day, without a shuffle."""
    start, hours = _spine_bounds(as_of, years_back, days_ahead)
    days = -(-hours // 24)
    return spark.range(days).select(
        F.date_add(F.lit(start.date()), F.col("id").cast("int")).alias("date_day"))


def _month(col: str = "order_date"):
    return F.trunc(F.col(col), "month")


def agg_customer_orders(fct_order_items: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per customer in the dimension: orders, lines, gross and net sales, returns, mean gross."""
    per_customer = fct_order_items.groupBy("customer_key").agg(
        F.count_distinct("order_key").alias("total_orders"),
        F.count(F.lit(1)).alias("total_order_items"),
        F.sum("gross_item_sales_amount").alias("total_gross_sales"),
        F.sum("net_item_sales_amount").alias("total_net_sales"),
        F.count_if(F.col("is_return")).cast("bigint").alias("total_returns"),
        (F.sum("gross_item_sales_amount").cast("double")
         / F.count("gross_item_sales_amount")).alias("avg_order_item_value"))
    customers = dim_customers.select("customer_key", F.col("name").alias("customer_name"),
                                     "nation", "region", "market_segment")
    return customers.join(per_customer, "customer_key", "inner").select(
        "customer_key", "customer_name", "nation", "region", "market_segment", "total_orders",
        "total_order_items", "total_gross_sales", "total_net_sales", "total_returns",
        "avg_order_item_value")


def agg_supplier_orders(fct_order_items: DataFrame, dim_suppliers: DataFrame) -> DataFrame:
    """Per supplier in the dimension: orders, lines, sales, quantity-weighted cost, margin."""
    per_supplier = fct_order_items.groupBy("supplier_key").agg(
        F.count_distinct("order_key").alias("total_orders"),
        F.count(F.lit(1)).alias("total_order_items"),
        F.sum("gross_item_sales_amount").alias("total_gross_sales"),
        F.sum("net_item_sales_amount").alias("total_net_sales"),
        F.sum(F.col("supplier_cost") * F.col("quantity")).cast("decimal(38,2)")
        .alias("total_supplier_cost"))
    suppliers = dim_suppliers.select("supplier_key", "supplier_name", "nation", "region")
    return (suppliers.join(per_supplier, "supplier_key", "inner")
            .withColumn("gross_margin", (F.col("total_gross_sales") - F.col("total_supplier_cost"))
                        .cast("decimal(38,2)"))
            .select("supplier_key", "supplier_name", "nation", "region", "total_orders",
                    "total_order_items", "total_gross_sales", "total_net_sales",
                    "total_supplier_cost", "gross_margin"))


def agg_monthly_gross_revenue(fct_order_items: DataFrame) -> DataFrame:
    return (fct_order_items.groupBy(_month().alias("order_month"))
            .agg(F.sum("gross_item_sales_amount").alias("gross_revenue")))


def agg_returned_orders_by_month(fct_order_items: DataFrame) -> DataFrame:
    """Returned lines, return rate and line count per order month, newest first."""
    return (fct_order_items.groupBy(_month().alias("order_month"))
            .agg(F.count_if(F.col("is_return")).cast("bigint").alias("returned_orders"),
                 F.count(F.lit(1)).alias("row_count"))
            .select("order_month", "returned_orders",
                    (F.col("returned_orders") / F.col("row_count")).cast("double")
                    .alias("return_rate"), "row_count")
            .orderBy(F.col("order_month").desc()))
