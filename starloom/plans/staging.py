"""Staging layer: raw tables renamed to business names, row for row.

Orders and lines are first reduced to their current version (latest ``loaded_at`` per key);
the other sources are taken as stored. Strings are copied unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import (
    is_high_priority_order, is_return, line_status_label, order_priority_label,
    order_status_label, return_flag_label, surrogate_key,
)
from starloom.sources.current import current_lines, current_orders


def stg_regions(raw_region: DataFrame) -> DataFrame:
    return raw_region.select(F.col("r_regionkey").alias("region_key"), F.col("r_name").alias("name"),
                             F.col("r_comment").alias("comment"))


def stg_nations(raw_nation: DataFrame) -> DataFrame:
    return raw_nation.select(F.col("n_nationkey").alias("nation_key"), F.col("n_name").alias("name"),
                             F.col("n_regionkey").alias("region_key"),
                             F.col("n_comment").alias("comment"))


def stg_customers(raw_customer: DataFrame) -> DataFrame:
    return raw_customer.select(
        F.col("c_custkey").alias("customer_key"), F.col("c_name").alias("name"),
        F.col("c_address").alias("address"), F.col("c_nationkey").alias("nation_key"),
        F.col("c_phone").alias("phone_number"),
        F.col("c_acctbal").cast("decimal(12,2)").alias("account_balance"),
        F.col("c_mktsegment").alias("market_segment"), F.col("c_comment").alias("comment"))


def stg_suppliers(raw_supplier: DataFrame) -> DataFrame:
    return raw_supplier.select(
        F.col("s_suppkey").alias("supplier_key"), F.col("s_name").alias("supplier_name"),
        F.col("s_address").alias("supplier_address"), F.col("s_nationkey").alias("nation_key"),
        F.col("s_phone").alias("phone_number"),
        F.col("s_acctbal").cast("decimal(12,2)").alias("account_balance"),
        F.col("s_comment").alias("comment"))


def stg_parts(raw_part: DataFrame) -> DataFrame:
    return raw_part.select(
        F.col("p_partkey").alias("part_key"), F.col("p_name").alias("name"),
        F.col("p_mfgr").alias("manufacturer"), F.col("p_brand").alias("brand"),
        F.col("p_type").alias("type"), F.col("p_size").cast("bigint").alias("size"),
        F.col("p_container").alias("container"),
        F.col("p_retailprice").cast("decimal(12,2)").alias("retail_price"),
        F.col("p_comment").alias("comment"))


def stg_part_suppliers(raw_partsupp: DataFrame) -> DataFrame:
    return raw_partsupp.select(
        surrogate_key("ps_partkey", "ps_suppkey").alias("part_supplier_key"),
        F.col("ps_partkey").alias("part_key"), F.col("ps_suppkey").alias("supplier_key"),
        F.col("ps_availqty").cast("bigint").alias("available_quantity"),
        F.col("ps_supplycost").cast("decimal(12,2)").alias("cost"),
        F.col("ps_comment").alias("comment"))


def stage_orders_rows(orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename and decode order rows that are already one per key (``keep`` passes through)."""
    code = F.col("o_orderpriority")
    return orders.select(*keep,
        F.col("o_orderkey").alias("order_key"), F.col("o_custkey").alias("customer_key"),
        F.col("o_orderstatus").alias("status_code"),
        order_status_label(F.col("o_orderstatus")).alias("status_label"),
        F.col("o_totalprice").cast("decimal(12,2)").alias("total_price"),
        F.col("o_orderdate").alias("order_date"), F.col("o_ordertime").alias("order_time"),
        code.alias("priority_code"), order_priority_label(code).alias("priority_label"),
        is_high_priority_order(code).alias("is_high_priority"),
        F.col("o_clerk").alias("clerk_name"),
        F.col("o_shippriority").cast("bigint").alias("ship_priority"),
        F.col("o_comment").alias("comment"))


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Current version of each order, renamed, with status and priority decoded."""
    return stage_orders_rows(current_orders(raw_orders))


def stage_line_rows(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename and decode line rows that are one per (order, line number); ``keep`` passes
    columns through."""
    flag = return_flag_label(F.col("l_returnflag"))
    return lines.select(*keep,
        surrogate_key("l_orderkey", "l_linenumber").alias("order_item_key"),
        F.col("l_orderkey").alias("order_key"), F.col("l_partkey").alias("part_key"),
        F.col("l_suppkey").alias("supplier_key"),
        F.col("l_linenumber").cast("bigint").alias("line_number"),
        F.col("l_quantity").cast("bigint").alias("quantity"),
        F.col("l_extendedprice").alias("extended_price"),
        F.col("l_discount").alias("discount_percentage"), F.col("l_tax").alias("tax_rate"),
        flag.alias("return_flag"), is_return(flag).alias("is_return"),
        line_status_label(F.col("l_linestatus")).alias("status_code"),
        F.col("l_shipdate").alias("ship_date"), F.col("l_commitdate").alias("commit_date"),
        F.col("l_receiptdate").alias("receipt_date"),
        F.col("l_shipinstruct").alias("ship_instructions"), F.col("l_shipmode").alias("ship_mode"),
        F.col("l_comment").alias("comment"))


def stg_line_items(raw_lineitem: DataFrame) -> DataFrame:
    """Current version of each order line, renamed, hashed and decoded."""
    return stage_line_rows(current_lines(raw_lineitem))
