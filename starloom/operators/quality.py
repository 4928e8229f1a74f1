"""Data tests: queries whose rows are violations, and the tools that run and record them.

Every check is a lazy DataFrame of failing rows (or failing values with counts). Checks that
count values aggregate before any join, so a heavily repeated value is one row by then.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.storage import replace_table
from starloom.functions import packed_key, row_to_json, surrogate_key, unpacked_key
from starloom.functions.times import ntz


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_unique(df: DataFrame, column: str, within: str | None = None) -> DataFrame:
    """Non-null values seen more than once: (unique_field, n_records).

    ``within`` names a column that the value is made from, so that equal values agree in it: rows that
    are split by it are then counted in place.
    """
    is_text = isinstance(df.schema[column].dataType, T.StringType)
    value = packed_key(column) if is_text else F.col(column)
    return (df.filter(F.col(column).isNotNull()).groupBy(value.alias("unique_field"), *([within] if within else []))
            .agg(F.count(F.lit(1)).alias("n_records")).filter(F.col("n_records") > 1)
            .select((unpacked_key if is_text else F.col)("unique_field").alias("unique_field"), "n_records"))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is null."""
    return df.filter(F.col(column).isNull())


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, failures) for each column, from a single pass over the table."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("failures"))
        for c in columns])).alias("r")).select("r.*")


def not_accepted(column: str, values: list[str]) -> Column:
    """Whether a value is filled but outside the list."""
    return F.col(column).isNotNull() & ~F.col(column).isin(*values)


def check_accepted_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Non-null values outside the list, with counts: (value_field, n_records)."""
    return (df.filter(not_accepted(column, values))
            .groupBy(F.col(column).alias("value_field")).agg(F.count(F.lit(1)).alias("n_records")))


def check_relationships(child: DataFrame, column: str, parent: DataFrame,
                        field_name: str) -> DataFrame:
    """Non-null child values with no parent row: (value, n_records).

    Both sides are reduced to distinct values first (combined map-side), so the anti join sees
    each value once however often it repeats.
    """
    values = (child.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
              .agg(F.count(F.lit(1)).alias("n_records")))
    parents = (parent.select(F.col(field_name).alias("value")).filter(F.col("value").isNotNull())
               .distinct())
    return values.join(parents, "value", "left_anti")


def check_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Rows below zero; null and zero pass."""
    return df.filter(F.col(column) < 0)


def check_between(df: DataFrame, column: str, min_value=None, max_value=None) -> DataFrame:
    """Rows outside the inclusive bounds; a missing bound is not checked, null passes."""
    cond = F.lit(False)
    if min_value is not None:
        cond = cond | (F.col(column) < min_value)
    if max_value is not None:
        cond = cond | (F.col(column) > max_value)
    return df.filter(cond)


def check_aggregates_match(left: DataFrame, right: DataFrame, by: str, left_expr: Column,
                           right_expr: Column, left_name: str, right_name: str,
                           dtype: str) -> DataFrame:
    """Groups whose aggregates differ between two tables, or that exist on one side only.

    Two nulls count as equal; a missing side counts as null.
    """
    a = left.groupBy(by).agg(left_expr.cast(dtype).alias(left_name))
    b = right.groupBy(by).agg(right_expr.cast(dtype).alias(right_name))
    both = a.join(b, by, "full_outer")
    return both.filter(~F.col(left_name).eqNullSafe(F.col(right_name))).select(by, left_name,
                                                                                right_name)


def check_latest_above(monthly: DataFrame, period: str, value: str,
                       threshold: float) -> DataFrame:
    """The newest period's row if its value is strictly above the threshold."""
    newest = monthly.agg(F.max(period)).first()[0]
    if newest is None:
        return monthly.limit(0).select(period, value)
    return monthly.filter((F.col(period) == F.lit(newest)) & (F.col(value) > threshold)) \
        .select(period, value)


def freshness_status(max_loaded_at: Column, as_of: dt.datetime, warn_after_days: int | None,
                     error_after_days: int | None) -> Column:
    """'error', 'warn' or 'pass' from the age of the newest row; error is tested first."""
    as_of_col = ntz(as_of)
    status = None
    for name, days in (("error", error_after_days), ("warn", warn_after_days)):
        if days is None:
            continue
        cond = max_loaded_at < as_of_col - F.make_dt_interval(days=F.lit(days))
        status = F.when(cond, name) if status is None else status.when(cond, name)
    return F.lit("pass") if status is None else status.otherwise("pass")


@dataclass
class Check:
    """A named data test: the failing rows of ``failures`` on ``model``, graded by severity.

    ``counted`` names a column whose sum is the failure count (for checks that report values
    with counts); otherwise each failing row counts once. With a ``condition``, ``failures``
    gives the whole table and the rows that meet the condition fail; all such checks of one
    table are counted in a single pass over it.
    """
    name: str
    model: str
    failures: Callable[[], DataFrame]
    severity: str = "error"
    column: str | None = None
    counted: str | None = None
    store: bool = False
    tags: dict = field(default_factory=dict)
    condition: Column | None = None


RESULT_SCHEMA = T.StructType([
    T.StructField("test_name", T.StringType()), T.StructField("model_name", T.StringType()),
    T.StructField("column_name", T.StringType()), T.StructField("severity", T.StringType()),
    T.StructField("failures", T.LongType()), T.StructField("status", T.StringType()),
])


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Stack frames with the same columns, pairing them up level by level.

    Each union is analysed as it is built, so a balanced tree keeps the analysis of many
    branches close to linear where a left-deep chain would grow quadratically.
    """
    while len(frames) > 1:
        frames = [frames[i].unionByName(frames[i + 1]) if i + 1 < len(frames) else frames[i]
                  for i in range(0, len(frames), 2)]
    return frames[0]


def _result(check: Check, failures: Column) -> Column:
    """A check's row of results, from its failure count."""
    bad = "warn" if check.severity == "warn" else "fail"
    return F.struct(F.lit(check.name).alias("test_name"), F.lit(check.model).alias("model_name"),
                    F.lit(check.column).cast("string").alias("column_name"),
                    F.lit(check.severity).alias("severity"), failures.alias("failures"),
                    F.when(failures == 0, "pass").otherwise(bad).alias("status"))


def run_checks(spark: SparkSession, checks: list[Check]) -> DataFrame:
    """One row per check: its failure count and status (pass, or its severity).

    The counts are computed by Spark and stacked into one table: one aggregate per table for all
    its checks with a condition, and one for each other check.
    """
    passes: dict[object, tuple[DataFrame, list[tuple[Check, Column]]]] = {}
    for check in checks:
        rows = check.failures()
        if check.condition is not None:
            shared, count = id(rows), F.count_if(check.condition)
        else:
            shared = check.name
            count = F.coalesce(F.sum(check.counted), F.lit(0)) if check.counted else F.count(F.lit(1))
        passes.setdefault(shared, (rows, []))[1].append((check, count.cast("bigint")))
    frames = []
    for rows, counted in passes.values():
        counts = rows.agg(*[count.alias(f"n{k}") for k, (_, count) in enumerate(counted)])
        frames.append(counts.select(F.inline(F.array(*[
            _result(check, F.col(f"n{k}")) for k, (check, _) in enumerate(counted)]))))
    if not frames:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return union_all(frames)


class GateError(RuntimeError):
    """A gating query returned a non-zero count."""

    def __init__(self, index: int, value):
        super().__init__(f"gate query {index} returned {value}, not 0")
        self.index, self.value = index, value


def block_on_checks(queries: list[DataFrame]) -> None:
    """Run counting queries in order; raise GateError at the first whose value is not 0.

    Each query's first cell is read (one row reaches the driver); later queries do not run.
    """
    for index, query in enumerate(queries, start=1):
        first = query.first()
        value = first[0] if first is not None else None
        if value is not None and value != 0:
            raise GateError(index, value)


def store_failures(failures: DataFrame, name: str, location: str) -> DataFrame:
    """Store a check's failing rows as table ``test_failures.<name>``, replacing the last run's."""
    return replace_table(failures, "test_failures", name, location)


FAILURE_LOG_SCHEMA = T.StructType([
    T.StructField("test_name", T.StringType()), T.StructField("model_name", T.StringType()),
    T.StructField("test_failures_json", T.StringType()),
    T.StructField("_timestamp", T.TimestampNTZType()),
])


def centralize_failures(spark: SparkSession, stored: dict[str, DataFrame],
                        run_at: dt.datetime) -> DataFrame:
    """Stack stored failing rows of several tests as one JSON column per row.

    The model name column holds the test's name. With no tests the table is empty but typed.
    """
    ts = ntz(run_at)
    frames = [df.select(F.lit(name).alias("test_name"), F.lit(name).alias("model_name"),
                        row_to_json().alias("test_failures_json"), ts.alias("_timestamp"))
              for name, df in stored.items()]
    if not frames:
        return spark.createDataFrame([], FAILURE_LOG_SCHEMA)
    return reduce(DataFrame.unionByName, frames)


def with_history_key(central: DataFrame) -> DataFrame:
    """Add ``sk_id``, a hash of test name, failing row and time, for the failure history."""
    return central.withColumn("sk_id", surrogate_key("test_name", "test_failures_json",
                                                     "_timestamp"))
