"""The order change feed: latest revision per key, and orders with revisions applied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.sources.current import current_orders, latest_per_key

ORDER_VALUE_COLUMNS = ["o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate",
                       "o_ordertime", "o_orderpriority", "o_clerk", "o_shippriority", "o_comment"]


def latest_revisions(revisions: DataFrame, before: Column | None = None) -> DataFrame:
    """One revision per order key: the latest by ``changed_at`` (then ``revision_id``).

    Identical repeats collapse; ``before`` limits the feed to revisions changed before a time.
    """
    if before is not None:
        revisions = revisions.filter(F.col("changed_at") < before)
    return latest_per_key(revisions, ["o_orderkey"], ["changed_at", "revision_id"])


def apply_revisions(orders: DataFrame, latest: DataFrame) -> DataFrame:
    """Orders (one row per key, order columns) after applying each key's latest revision.

    'D' removes the key; 'U' and 'I' set every order column to the revision's values, adding
    the key if absent. Adds ``last_changed_at``, null for keys without a revision.
    """
    base = orders.select(*ORDER_VALUE_COLUMNS).alias("o")
    rev = latest.select("op", "changed_at", *ORDER_VALUE_COLUMNS).alias("r")
    joined = base.join(rev, F.col("o.o_orderkey") == F.col("r.o_orderkey"), "full_outer")
    revised = F.col("r.o_orderkey").isNotNull()
    kept = joined.filter(~revised | (F.col("r.op") != "D"))
    return kept.select(
        *[F.when(revised, F.col(f"r.{c}")).otherwise(F.col(f"o.{c}")).alias(c)
          for c in ORDER_VALUE_COLUMNS],
        F.col("r.changed_at").alias("last_changed_at"))


def revised_orders(raw_orders: DataFrame, revisions: DataFrame,
                   before: Column | None = None) -> DataFrame:
    """Current orders with the change feed (optionally only changes before a time) applied."""
    return apply_revisions(current_orders(raw_orders), latest_revisions(revisions, before))
