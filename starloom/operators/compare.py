"""Compare two versions of a keyed table: which rows came, went or changed, and in which columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import same_within

# Doubles that differ by less than this share of the larger one count as equal.
DOUBLE_TOLERANCE = 1e-9


def _same(dtype: str, old: Column, new: Column) -> Column:
    """Whether two values agree; two nulls do."""
    same = old.eqNullSafe(new)
    if dtype in ("double", "float"):
        close = F.abs(old - new) <= DOUBLE_TOLERANCE * F.greatest(F.abs(old), F.abs(new))
        return same | F.coalesce(close, F.lit(False))
    return same


def changed_rows(old: DataFrame, new: DataFrame, key: str, split_by: str | None = None) -> DataFrame:
    """The rows that differ between two versions of a table with a unique key.

    ``change`` is 'added', 'removed' or 'changed'; ``old`` and ``new`` hold the rows' values side by
    side, and ``columns`` names the ones that changed. Tables that are both stored split by a column
    meet without a shuffle if it is given as ``split_by``; it is never null and has one value per key.
    """
    values = [(c, t) for c, t in new.dtypes if c != key]

    def side(df: DataFrame, name: str) -> DataFrame:
        part = [F.col(split_by).alias(f"{name}_part")] if split_by else []
        return df.select(F.col(key).alias(f"{name}_key"), *part, F.struct(*[c for c, _ in values]).alias(name))

    same_key = F.col("old_key").eqNullSafe(F.col("new_key"))
    if split_by:
        same_key = (F.col("old_part") == F.col("new_part")) & same_within(F.col("old_key"), F.col("new_key"))

    differing = F.array_compact(F.array(*[
        F.when(~_same(t, F.col(f"old.{c}"), F.col(f"new.{c}")), F.lit(c)) for c, t in values]))
    removed, added = F.col("new").isNull(), F.col("old").isNull()
    change = F.when(added, "added").when(removed, "removed").when(F.size("columns") > 0, "changed")
    return (side(old, "old").join(side(new, "new"), same_key, "full_outer")
            .withColumn("columns", F.when(~added & ~removed, differing))
            .select(F.when(added, F.col("new_key")).otherwise(F.col("old_key")).alias(key),
                    change.alias("change"), "columns", "old", "new")
            .filter("change IS NOT NULL"))


def count_changes(changes: DataFrame, old: DataFrame, key: str) -> DataFrame:
    """Per column outside the key, the rows added and removed, and those in both by whether they agree.

    ``changes`` are the stored rows of ``changed_rows``, and ``old`` the version they start from.
    """
    columns = [c for c in old.columns if c != key]
    counts = changes.agg(F.count_if(F.col("change") == "added").alias("added_rows"),
                         F.count_if(F.col("change") == "removed").alias("removed_rows"),
                         *[F.count_if(F.array_contains("columns", c)).alias(f"changed_{i}")
                           for i, c in enumerate(columns)])
    before = old.agg(F.count(F.lit(1))).scalar()
    return counts.withColumn("kept_rows", before - F.col("removed_rows")).select(
        "added_rows", "removed_rows", "kept_rows", F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"changed_{i}").alias("changed_rows"))
            for i, c in enumerate(columns)]))).select(
        "column_name", "added_rows", "removed_rows",
        (F.col("kept_rows") - F.col("changed_rows")).alias("equal_rows"), "changed_rows")
