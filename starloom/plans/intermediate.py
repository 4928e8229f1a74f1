"""Intermediate models: priced order lines, customer value, and part-supplier offers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import (
    customer_tier, high_value_flag, low_value_flag, mid_value_flag, money, stock_status,
)

ORDER_ITEM_COLUMNS = [
    "order_item_key", "order_key", "customer_key", "part_key", "supplier_key", "order_date",
    "order_status_code", "is_return", "line_number", "order_item_status_code", "ship_date",
    "commit_date", "receipt_date", "ship_mode", "extended_price", "quantity", "base_price",
    "discount_percentage", "discounted_price", "gross_item_sales_amount",
    "discounted_item_sales_amount", "item_discount_amount", "tax_rate", "item_tax_amount",
    "net_item_sales_amount",
]

# What ``price_lines`` adds.
PRICING_COLUMNS = [
    "base_price", "discounted_price", "gross_item_sales_amount", "discounted_item_sales_amount",
    "item_discount_amount", "item_tax_amount", "net_item_sales_amount",
]


def pricing_columns(price: Column, qty: Column, discount: Column, tax: Column) -> dict:
    """The pricing chain as column expressions, keyed by output name.

    Each amount is rounded to three decimals, and later steps use the rounded earlier ones,
    so the net amount is not the unrounded product rounded once.
    """
    base = F.when(qty != 0, money(price / qty))
    discount_amount = money(-price * discount)
    tax_amount = money((price + discount_amount) * tax)
    return {
        "base_price": base,
        "discounted_price": money(base * (F.lit(1) - discount)),
        "gross_item_sales_amount": price,
        "discounted_item_sales_amount": money(price * (F.lit(1) - discount)),
        "item_discount_amount": discount_amount,
        "item_tax_amount": tax_amount,
        "net_item_sales_amount": money(price + discount_amount + tax_amount),
    }


def price_lines(df: DataFrame) -> DataFrame:
    """Add the pricing chain to rows with extended_price, quantity, discount and tax."""
    priced = pricing_columns(F.col("extended_price"), F.col("quantity"),
                             F.col("discount_percentage"), F.col("tax_rate"))
    return df.select("*", *[c.alias(n) for n, c in priced.items()])


def order_side(stg_orders: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """What priced lines take from their order."""
    return stg_orders.select("order_key", "customer_key", "order_date",
                             F.col("status_code").alias("order_status_code"), *extra)


def line_side(stg_line_items: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """What priced lines take from their line."""
    return stg_line_items.select(*extra,
        "order_item_key", "order_key", "part_key", "supplier_key", "is_return", "line_number",
        F.col("status_code").alias("order_item_status_code"), "ship_date", "commit_date",
        "receipt_date", "ship_mode", "extended_price", "quantity", "discount_percentage",
        "tax_rate")


def order_items(stg_orders: DataFrame, stg_line_items: DataFrame,
                order_extra: tuple[str, ...] = (), line_extra: tuple[str, ...] = ()) -> DataFrame:
    """One priced row per current line whose current order exists.

    ``order_extra`` and ``line_extra`` carry further columns of either side to the output.
    """
    lines, orders = line_side(stg_line_items, line_extra), order_side(stg_orders, order_extra)
    return price_lines(lines.join(orders, "order_key", "inner")).select(
        *ORDER_ITEM_COLUMNS, *order_extra, *line_extra)


def order_items_since(raw_orders: DataFrame, raw_lineitem: DataFrame, since, dealt: bool = False) -> DataFrame:
    """``order_items`` rows with ``order_date >= since``, planned for a recent ``since``.

    Only order keys with some version dated on or after ``since`` can qualify; those keys are
    found with a filter that reaches the scan, and only their versions are reduced to the
    current one (then filtered again on the current date, which keeps the result exact when a
    correction moves a date). Lines are kept for the surviving keys before their own
    reduction, which is exact because all versions of a line share its order key.
    With no ``since`` this is ``order_items`` over everything. Rows of both tables that are ``dealt``
    out by their order already stay where they are.
    """
    from starloom.plans.staging import stage_line_rows, stage_orders_rows
    from starloom.sources.current import current_lines, current_orders

    if since is None:
        orders = stage_orders_rows(current_orders(raw_orders))
        return order_items(orders, stage_line_rows(current_lines(raw_lineitem, dealt)))
    candidates = raw_orders.filter(F.col("o_orderdate") >= F.lit(since)).select("o_orderkey")
    versions = raw_orders.join(candidates.distinct(), "o_orderkey", "left_semi")
    orders = stage_orders_rows(current_orders(versions)) \
        .filter(F.col("order_date") >= F.lit(since))
    keys = orders.select(F.col("order_key").alias("l_orderkey"))
    lines = raw_lineitem.join(keys, "l_orderkey", "left_semi")
    return order_items(orders, stage_line_rows(current_lines(lines, dealt)))


def customer_order_value(stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Sum of order totals per known customer with at least one order.

    ``order_value`` is null when every total is null. Orders are aggregated before the join,
    so a customer with a large share of orders becomes one row before any shuffle join.
    """
    totals = (stg_orders.filter(F.col("customer_key").isNotNull())
              .groupBy("customer_key").agg(F.sum("total_price").alias("order_value")))
    return totals.join(stg_customers.select("customer_key"), "customer_key", "left_semi")


def customer_flags_from_value(value: DataFrame) -> DataFrame:
    lifetime = F.coalesce(F.col("order_value"), F.lit(0)).cast("decimal(24,2)")
    return value.select(
        "customer_key", lifetime.alias("lifetime_value"),
        high_value_flag(lifetime).alias("is_high_value"),
        mid_value_flag(lifetime).alias("is_mid_value"),
        low_value_flag(lifetime).alias("is_low_value"))


def customer_tiers_from_value(value: DataFrame) -> DataFrame:
    lifetime = F.col("order_value").cast("decimal(24,2)")
    return value.select("customer_key", lifetime.alias("lifetime_value"),
                        customer_tier(lifetime).alias("tier_name"))


def customer_flags(stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Lifetime value (0 when all totals are null) and Y/N value flags per customer."""
    return customer_flags_from_value(customer_order_value(stg_customers, stg_orders))


def customer_tiers(stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Lifetime value (null when all totals are null) and spending tier per customer."""
    return customer_tiers_from_value(customer_order_value(stg_customers, stg_orders))


PART_SUPPLIER_V1_COLUMNS = [
    "part_supplier_key", "part_key", "part_name", "manufacturer", "brand", "part_type",
    "part_size", "container", "retail_price", "supplier_key", "supplier_name",
    "supplier_address", "phone_number", "account_balance", "nation_key", "available_quantity",
    "cost",
]
PART_SUPPLIER_V2_COLUMNS = [c for c in PART_SUPPLIER_V1_COLUMNS if c != "container"] + [
    "total_inventory_value", "supply_margin", "stock_status"]


def _offers(stg_parts: DataFrame, stg_suppliers: DataFrame, stg_part_suppliers: DataFrame):
    parts = stg_parts.select("part_key", F.col("name").alias("part_name"), "manufacturer",
                             "brand", F.col("type").alias("part_type"),
                             F.col("size").alias("part_size"), "container", "retail_price")
    suppliers = stg_suppliers.select("supplier_key", "supplier_name", "supplier_address",
                                     "phone_number", "account_balance", "nation_key")
    offers = stg_part_suppliers.select("part_supplier_key", "part_key", "supplier_key",
                                       "available_quantity", "cost")
    return offers.join(parts, "part_key", "inner").join(suppliers, "supplier_key", "inner")


def part_suppliers_v1(stg_parts: DataFrame, stg_suppliers: DataFrame,
                      stg_part_suppliers: DataFrame) -> DataFrame:
    """Each offer whose part and supplier exist, with attributes of both."""
    return _offers(stg_parts, stg_suppliers, stg_part_suppliers).select(*PART_SUPPLIER_V1_COLUMNS)


def part_suppliers_v2(stg_parts: DataFrame, stg_suppliers: DataFrame,
                      stg_part_suppliers: DataFrame) -> DataFrame:
    """Version 1 without container, plus inventory value, supply margin and stock status."""
    return second_version(part_suppliers_v1(stg_parts, stg_suppliers, stg_part_suppliers))


def second_version(part_suppliers_v1: DataFrame) -> DataFrame:
    """Version 2 from the rows of version 1, whether these are stored or not."""
    return part_suppliers_v1.select(
        *[c for c in PART_SUPPLIER_V1_COLUMNS if c != "container"],
        (F.col("available_quantity") * F.col("cost")).cast("decimal(38,2)")
        .alias("total_inventory_value"),
        (F.col("retail_price") - F.col("cost")).cast("decimal(13,2)").alias("supply_margin"),
        stock_status(F.col("available_quantity")).alias("stock_status"))


def part_suppliers(stg_parts: DataFrame, stg_suppliers: DataFrame,
                   stg_part_suppliers: DataFrame, version: int = 2) -> DataFrame:
    """The part-supplier table at a version; the latest (2) when none is named."""
    build = {1: part_suppliers_v1, 2: part_suppliers_v2}[version]
    return build(stg_parts, stg_suppliers, stg_part_suppliers)
