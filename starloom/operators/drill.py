"""Joins on keys where null matches null: lookups and drill-across of two aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` with null equal to null; a full outer join coalesces the keys."""
    lft, rgt = left.alias("_left"), right.alias("_right")
    cond = None
    for k in keys:
        c = F.col(f"_left.{k}").eqNullSafe(F.col(f"_right.{k}"))
        cond = c if cond is None else cond & c
    joined = lft.join(rgt, cond, how)
    key_cols = [F.coalesce(F.col(f"_left.{k}"), F.col(f"_right.{k}")).alias(k)
                if how == "full_outer" else F.col(f"_left.{k}").alias(k) for k in keys]
    return joined.select(*key_cols,
                         *[F.col(f"_left.{c}").alias(c) for c in left.columns if c not in keys],
                         *[F.col(f"_right.{c}").alias(c) for c in right.columns if c not in keys])


def drill_across(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Combine two facts aggregated on the same keys: one row per key present on either side.

    The facts are never joined row to row; a side without the key contributes nulls.
    """
    return null_safe_join(left, right, keys, "full_outer")
