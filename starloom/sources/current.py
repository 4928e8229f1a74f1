"""Reduce raw tables that hold repeats and corrections to their current rows.

A raw table may deliver a row twice or deliver a later correction of a key. The current row
of a key is the one with the latest ``loaded_at``; identical repeats collapse into one.

The reduction is an aggregation, not a window: ``max_by`` is combined map-side, so a key or a
group of copies that holds a large share of all rows is collapsed inside each map task
before the shuffle instead of landing whole in one reduce task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import ntz


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str] | str) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` value(s).

    Each column is its own ``max_by`` aggregate, so columns a later step does not use are
    pruned from the aggregation and from the Parquet scan. Rows that tie on the ordering are
    copies of each other by the sources' promise, so the columns agree on one row.
    """
    order_cols = [order_by] if isinstance(order_by, str) else list(order_by)
    ordering = (F.col(order_cols[0]) if len(order_cols) == 1
                else F.struct(*[F.col(c) for c in order_cols]))
    values = [c for c in df.columns if c not in keys]
    rows = df.groupBy(*keys).agg(*[F.max_by(F.col(c), ordering).alias(c) for c in values])
    return rows.select(*df.columns)


def current_orders(raw_orders: DataFrame) -> DataFrame:
    """Current version of each order: latest ``loaded_at`` per ``o_orderkey``."""
    return latest_per_key(raw_orders, ["o_orderkey"], "loaded_at")


def current_lines(raw_lineitem: DataFrame, dealt: bool = False) -> DataFrame:
    """Current version of each order line: latest ``loaded_at`` per (order, line number).

    Lines are dealt out by their order, so joining them with orders or grouping them by order
    needs no second shuffle. Lines that are ``dealt`` out so already stay where they are.
    """
    rows = raw_lineitem if dealt else raw_lineitem.repartition("l_orderkey")
    return latest_per_key(rows, ["l_orderkey", "l_linenumber"], "loaded_at")


def loaded_before(df: DataFrame, cut: str | Column) -> DataFrame:
    """Rows that had landed before ``cut`` (a timestamp literal or column)."""
    bound = cut if isinstance(cut, Column) else ntz(cut)
    return df.filter(F.col("loaded_at") < bound)
