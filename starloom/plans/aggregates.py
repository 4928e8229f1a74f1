"""The fact aggregates as sums that can be corrected by change.

Every measure of a group is a sum over orders, the number of orders included. So when some orders
change, it is enough to subtract what they gave to their old groups and to add what they give to
their new ones. Beside each sum stands the number of values in it: a sum of none is null, and a
group without lines disappears.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = ["grouping", "group_key"]
SUMS = {"total_gross_sales": "decimal(22,2)", "total_net_sales": "decimal(26,3)",
        "total_supplier_cost": "decimal(38,2)"}
COUNTS = ["total_orders", "total_order_items", "total_returns", *[f"{c}_values" for c in SUMS]]

# Each aggregate's grouping and the measures it has.
AGGREGATES = {
    "fct_agg_customer_orders": ("customer", ["total_orders", "total_order_items", "total_gross_sales",
                                             "total_net_sales", "total_returns"]),
    "fct_agg_supplier_orders": ("supplier", ["total_orders", "total_order_items", "total_gross_sales",
                                             "total_net_sales", "total_supplier_cost"]),
    "fct_agg_monthly_gross_revenue": ("month", ["total_gross_sales"]),
    "fct_agg_returned_orders_by_month": ("month", ["total_order_items", "total_returns"]),
}
MEASURES = ["total_orders", "total_order_items", "total_gross_sales", "total_net_sales",
            "total_supplier_cost", "total_returns"]


def group_sums(fct_order_items: DataFrame, dim_customers: DataFrame, dim_suppliers: DataFrame) -> DataFrame:
    """All measures by customer, by supplier and by order month, in one pass over the lines.

    Lines are summed per group and order first, so that a group with very many lines spreads.
    Customers and suppliers outside their dimension are left out.
    """
    groups = F.array(*[F.struct(F.lit(name).alias("grouping"), key.cast("string").alias("group_key"))
                       for name, key in (("customer", F.col("customer_key")), ("supplier", F.col("supplier_key")),
                                         ("month", F.trunc("order_date", "month")))])
    lines = fct_order_items.select(
        "order_key", "is_return", F.inline(groups), F.col("gross_item_sales_amount").alias("total_gross_sales"),
        F.col("net_item_sales_amount").alias("total_net_sales"),
        (F.col("supplier_cost") * F.col("quantity")).alias("total_supplier_cost"))
    per_order = lines.groupBy(*GROUP, "order_key").agg(
        F.count("*").alias("total_order_items"), F.count_if("is_return").alias("total_returns"),
        *[F.sum(c).alias(c) for c in SUMS], *[F.count(c).alias(f"{c}_values") for c in SUMS])
    sums = per_order.withColumn("total_orders", F.lit(1)).groupBy(*GROUP).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in COUNTS], *[F.sum(c).cast(t).alias(c) for c, t in SUMS.items()])
    known = (dim_customers.select(F.lit("customer").alias("grouping"), F.col("customer_key").cast("string"))
             .union(dim_suppliers.select(F.lit("supplier"), F.col("supplier_key").cast("string")))
             .toDF(*GROUP))
    return (sums.where("grouping = 'month'")
            .unionByName(sums.where("grouping <> 'month'").join(known, GROUP, "left_semi")))


def add_up(parts: list[tuple[int, DataFrame]]) -> DataFrame:
    """Group sums added (sign 1) and subtracted (sign -1)."""
    signed = [part.select(*GROUP, *[(F.col(c) * sign).alias(c) for c in [*COUNTS, *SUMS]]) for sign, part in parts]
    return reduce(DataFrame.unionByName, signed).groupBy(*GROUP).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in COUNTS],
        *[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in SUMS.items()])


def aggregate_rows(sums: DataFrame) -> DataFrame:
    """One row per aggregate and group: ``model_name``, ``group_key`` and the measures it has."""
    shown = {c: F.when(F.col(f"{c}_values") > 0, F.col(c)) if c in SUMS else F.col(c) for c in MEASURES}
    types = {c: SUMS.get(c, "bigint") for c in MEASURES}
    filled = sums.where("total_order_items > 0")
    return reduce(DataFrame.unionByName, [
        filled.where(F.col("grouping") == grouping).select(
            F.lit(model).alias("model_name"), "group_key",
            *[(shown[c] if c in measures else F.lit(None)).cast(types[c]).alias(c) for c in MEASURES])
        for model, (grouping, measures) in AGGREGATES.items()])
