"""Monthly revenue as it was known at each month's end.

Each version of an order or line is current for a range of month ends. A priced pair of versions
adds to its order month when both ranges have begun and is taken off when one ends, so all month
ends follow from one pass over the versions and a running sum over months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.plans.backfill import current_ranges
from starloom.plans.intermediate import order_items
from starloom.plans.staging import stage_line_rows, stage_orders_rows


def restate_monthly_revenue(raw_orders: DataFrame, raw_lineitem: DataFrame, first: dt.date,
                            last: dt.date) -> DataFrame:
    """Net revenue per order month known at the end of each month from ``first`` to ``last``.

    ``known_at`` is the day after the month's end. ``restated_by`` is the change since the
    month end before.
    """
    last_month = (last.year - first.year) * 12 + last.month - first.month
    orders = current_ranges(raw_orders, ["o_orderkey"], first, last_month, "_o")
    lines = current_ranges(raw_lineitem, ["l_orderkey", "l_linenumber"], first, last_month, "_l")
    pairs = order_items(stage_orders_rows(orders, keep=("_o_from", "_o_to")),
                        stage_line_rows(lines, keep=("_l_from", "_l_to")),
                        order_extra=("_o_from", "_o_to"), line_extra=("_l_from", "_l_to"))
    start, end = F.greatest("_o_from", "_l_from"), F.least("_o_to", "_l_to")
    net = F.coalesce("net_item_sales_amount", F.lit(0)).cast("decimal(38,3)")

    def change(month, sign: int):
        return F.struct(month.alias("_month"), F.lit(sign).alias("_lines"),
                        (net * sign).cast("decimal(38,3)").alias("_net"))

    changes = (pairs.filter(start <= end)
               .select(F.trunc("order_date", "month").alias("order_month"),
                       F.explode(F.array(change(start, 1), change(end + 1, -1))).alias("_c"))
               .select("order_month", "_c.*").filter(F.col("_month") <= last_month)
               .groupBy("order_month", "_month")
               .agg(F.sum("_lines").alias("_lines"),
                    F.sum("_net").cast("decimal(38,3)").alias("_net")))
    grid = changes.groupBy("order_month").agg(F.min("_month").alias("_first")).select(
        "order_month", F.explode(F.sequence("_first", F.lit(last_month))).alias("_month"))
    so_far = Window.partitionBy("order_month").orderBy("_month") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(changes, ["order_month", "_month"], "left")
            .select(F.add_months(F.lit(first), F.col("_month") + 1).alias("known_at"), "order_month",
                    F.sum("_lines").over(so_far).alias("line_count"),
                    F.sum("_net").over(so_far).cast("decimal(38,3)").alias("net_revenue"),
                    F.coalesce("_net", F.lit(0)).cast("decimal(38,3)").alias("restated_by"))
            .filter(F.col("line_count") > 0))
