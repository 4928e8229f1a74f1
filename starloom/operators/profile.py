"""Column profiles of a table: nulls, exact distinct values, uniqueness and range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _per_column(columns: list[str], **stats) -> F.Column:
    """Turn one wide row into a row per column; each statistic is a function of the column's place."""
    return F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), *[stat(i).alias(name) for name, stat in stats.items()])
        for i, c in enumerate(columns)]))


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column of a stored table, which is read twice.

    Ranges and nulls take one pass without a shuffle. Distinct values are counted as (column, value)
    pairs, combined before the shuffle: a column of few values costs next to nothing however long the
    table is, and a very frequent value is one pair per task. Ranges follow the column's own order and
    are given as text.
    """
    columns = df.columns
    ranges = df.agg(F.count(F.lit(1)).alias("row_count"), *[
        stat(F.col(c)).alias(f"{name}_{i}") for i, c in enumerate(columns)
        for name, stat in (("filled", F.count), ("min", F.min), ("max", F.max))])
    ranges = ranges.select("row_count", _per_column(
        columns, null_count=lambda i: F.col("row_count") - F.col(f"filled_{i}"),
        min_value=lambda i: F.col(f"min_{i}").cast("string"),
        max_value=lambda i: F.col(f"max_{i}").cast("string")))
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])))
    distinct = (values.filter("value IS NOT NULL").groupBy("column_name", "value")
                .agg(F.count(F.lit(1)).alias("copies"))
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count")))
    count = F.coalesce("distinct_count", F.lit(0))
    return ranges.join(distinct, "column_name", "left").select(
        "column_name", "row_count", "null_count", count.alias("distinct_count"),
        (count == F.col("row_count")).alias("is_unique"), "min_value", "max_value")
