"""Monthly replay of the incremental order-line load, computed set-wise in one pass.

The replay runs the incremental rule once per load month M (rows landed before the month
after M, cursor = newest order date already loaded, delta = source rows on or after the
cursor, delta rows replace their keys). Running it month by month costs one Spark job per
month; the same result follows from ranges instead:

* a version of an order or line is current for a contiguous range of months, from the month it
  landed to the month before its next version landed;
* a (line version, order version) pair is in the month-M source exactly for the overlap of the
  two ranges;
* the cursor never falls: before month j it is the newest order date of any pair whose
  overlap starts before j;
* so a pair is in the delta from the start of its overlap until the last month whose cursor
  does not exceed its order date (the cursor is non-decreasing, so that is a prefix).

The deltas of a block of months are produced at once (a pair is typically in one or two deltas),
and the target after month M is the newest delta row per key over the months up to M. A block
takes from the ones before it only the cursor, which is the newest order date they loaded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.plans.intermediate import ORDER_ITEM_COLUMNS, order_items
from starloom.plans.staging import stage_line_rows, stage_orders_rows
from starloom.sources.current import latest_per_key, loaded_before

LOAD_MONTH = "load_month"


def month_number(ts: Column, first: dt.date) -> Column:
    """Months from ``first`` to the month of ``ts``; earlier landings count as month 0."""
    n = (F.year(ts) - first.year) * 12 + F.month(ts) - first.month
    return F.greatest(n, F.lit(0))


def current_ranges(raw: DataFrame, keys: list[str], first: dt.date, last_month: int,
                   prefix: str) -> DataFrame:
    """Each distinct version with the months ``[<prefix>_from, <prefix>_to]`` it is current.

    Rows are dealt out once by the first key column, the order. Copies of a landing then collapse
    where they are, and so do the window and the join of lines with their order, without moving
    rows again; columns that no later step uses are not read.
    """
    versions = latest_per_key(raw.repartition(keys[0]), [*keys, "loaded_at"], "loaded_at")
    w = Window.partitionBy(*keys).orderBy("loaded_at")
    nxt = F.lead("loaded_at").over(w)
    start, end = f"{prefix}_from", f"{prefix}_to"
    ranged = (versions.withColumn(start, month_number(F.col("loaded_at"), first))
              .withColumn(end, F.when(nxt.isNull(), F.lit(last_month))
                          .otherwise(month_number(nxt, first) - 1)))
    return ranged.filter(F.col(start) <= F.col(end))


def monthly_deltas(raw_orders: DataFrame, raw_lineitem: DataFrame, start: dt.date, first_month: int,
                   last_month: int, cursor: dt.date | None = None) -> DataFrame:
    """The deltas of some months of the replay: ``order_items`` columns plus ``load_month``.

    Months count from ``start``, the first of all. ``cursor`` is the newest order date loaded in
    earlier months; orders before it can no longer enter.
    """
    until = F.add_months(F.lit(start), last_month + 1).cast("timestamp_ntz")
    raw_orders, raw_lineitem = loaded_before(raw_orders, until), loaded_before(raw_lineitem, until)
    known = F.lit(cursor).cast("date")
    orders = current_ranges(raw_orders, ["o_orderkey"], start, last_month, "_o")
    lines = current_ranges(raw_lineitem, ["l_orderkey", "l_linenumber"], start, last_month, "_l")
    if cursor is not None:
        orders = orders.filter(F.col("o_orderdate") >= known)
    pairs = order_items(stage_orders_rows(orders, keep=("_o_from", "_o_to")),
                        stage_line_rows(lines, keep=("_l_from", "_l_to")),
                        order_extra=("_o_from", "_o_to"), line_extra=("_l_from", "_l_to"))
    pairs = (pairs.withColumn("_from", F.greatest("_o_from", "_l_from"))
             .withColumn("_to", F.least("_o_to", "_l_to"))
             .filter(F.col("_from") <= F.col("_to")))

    # Cursor before month j: newest order date of pairs starting before j (null: none yet).
    starts = pairs.groupBy("_from").agg(F.max("order_date").alias("_newest"))
    months = pairs.sparkSession.range(last_month + 1).select(F.col("id").cast("int").alias("_j"))
    by_month = months.join(starts, months["_j"] == starts["_from"], "left")
    running = Window.orderBy("_j").rowsBetween(Window.unboundedPreceding, -1)
    cursors = by_month.select("_j", F.greatest(F.max("_newest").over(running), known).alias("_cursor"))

    # Last month whose cursor does not exceed each order date (cursor rows sort first).
    dates = pairs.select(F.col("order_date").alias("_date")).distinct() \
        .select("_date", F.lit(None).cast("int").alias("_j"), F.lit(1).alias("_kind"))
    marks = cursors.select(F.col("_cursor").alias("_date"), "_j", F.lit(0).alias("_kind"))
    sweep = Window.orderBy(F.col("_date").asc_nulls_first(), "_kind") \
        .rowsBetween(Window.unboundedPreceding, 0)
    reach = (marks.unionByName(dates).withColumn("_reach", F.max("_j").over(sweep))
             .filter(F.col("_kind") == 1).select(F.col("_date").alias("order_date"), "_reach"))

    # One row per order day: small however many lines there are.
    in_delta = (pairs.join(F.broadcast(reach), "order_date", "left")
                .withColumn("_from", F.greatest("_from", F.lit(first_month)))
                .withColumn("_until", F.least("_to", "_reach"))
                .filter(F.col("_from") <= F.col("_until")))
    spread = in_delta.withColumn("_m", F.explode(F.sequence("_from", "_until")))
    return spread.select(*ORDER_ITEM_COLUMNS, F.add_months(F.lit(start), F.col("_m"))
                         .alias(LOAD_MONTH))


def target_after(deltas: DataFrame, month: dt.date | None = None) -> DataFrame:
    """The target after a load month (after the last one when none is given)."""
    if month is not None:
        deltas = deltas.filter(F.col(LOAD_MONTH) <= F.lit(month))
    return latest_per_key(deltas, ["order_item_key"], LOAD_MONTH).select(*ORDER_ITEM_COLUMNS)
