"""Time-window metrics over daily data, reported on a spine of days.

Everything is first reduced to one row per day (and group), so the windows below sort at most
one row per calendar day per group, however large the facts are.

* ``running_totals``: all-time running sums, reported on spine days.
* ``trailing_sums``: sums over ``lower(D) < day <= D`` as the difference of two running sums,
  which is exact for calendar-month windows where a fan-out by day offsets is not.
* ``rolling_distinct``: exact distinct ids over a trailing window. Per id the days it was
  seen are merged into intervals of spine days that see it, and a sweep over +1/-1 events
  counts ids per day. The sort per id is bounded by the number of distinct days, so one id
  that holds a large share of the rows does not make a large task.
* ``sketch_distinct``: approximate trailing distinct counts from one mergeable sketch per day.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.drill import null_safe_join as _null_safe_join

DayFn = Callable[[Column], Column]


def weekly_lower(day: Column) -> Column:
    """Exclusive lower bound of a trailing seven-day window ending on ``day``."""
    return F.date_sub(day, 7)


def months_lower(months: int) -> DayFn:
    """Exclusive lower bound of a trailing calendar-month window ending on ``day``.

    ``add_months`` keeps the day of month or takes the last day of a shorter month.
    """
    return lambda day: F.add_months(day, -months)


def _dense_days(daily: DataFrame, day: str, by: list[str], spine: DataFrame,
                spine_day: str) -> DataFrame:
    """Every day from the group's first day to the spine's last day, per group."""
    last = spine.agg(F.max(spine_day)).first()[0]
    first = daily.groupBy(*by).agg(F.min(day).alias("_first"))
    end = F.greatest(F.col("_first"), F.lit(last))
    return first.select(*by, F.explode(F.sequence("_first", end)).alias(day))


def running_totals(daily: DataFrame, day: str, values: list[str], spine: DataFrame,
                   spine_day: str, by: list[str] | None = None) -> DataFrame:
    """Running sums of ``values`` over all days up to each spine day, per ``by`` group.

    ``daily`` holds one row per (group, day). Returns (group, spine_day, values) for spine
    days on or after the group's first day.
    """
    by = by or []
    dense = _dense_days(daily, day, by, spine, spine_day)
    filled = _null_safe_join(dense, daily, by + [day], "left")
    order = Window.partitionBy(*by).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    cumulative = filled.select(*by, day, *[F.sum(F.coalesce(F.col(v), F.lit(0))).over(order)
                                           .alias(v) for v in values])
    on_spine = spine.select(F.col(spine_day).alias(day))
    return cumulative.join(on_spine, day, "left_semi").withColumnRenamed(day, spine_day)


def trailing_sums(daily: DataFrame, day: str, values: list[str], spine: DataFrame,
                  spine_day: str, lower: DayFn, by: list[str] | None = None) -> DataFrame:
    """Sums of ``values`` over ``lower(D) < day <= D`` for each spine day D, per group.

    Computed as running(D) - running(lower(D)), both read from a dense running total.
    """
    by = by or []
    dense = _dense_days(daily, day, by, spine, spine_day)
    filled = _null_safe_join(dense, daily, by + [day], "left")
    order = Window.partitionBy(*by).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    cumulative = filled.select(*by, F.col(day), *[F.sum(F.coalesce(F.col(v), F.lit(0))).over(order)
                                                  .alias(v) for v in values])
    at_d = cumulative.join(spine.select(F.col(spine_day).alias(day)), day, "left_semi")
    at_d = at_d.withColumn("_lower", lower(F.col(day)))
    before = cumulative.select(*by, F.col(day).alias("_lower"),
                               *[F.col(v).alias(f"_before_{v}") for v in values])
    joined = _null_safe_join(at_d, before, by + ["_lower"], "left")
    return joined.select(*by, F.col(day).alias(spine_day), *[
        (F.col(v) - F.coalesce(F.col(f"_before_{v}"), F.lit(0))).cast(
            cumulative.schema[v].dataType).alias(v) for v in values])


def _intervals(seen: DataFrame, id_col: str, day: str, last_day: DayFn,
               by: list[str]) -> DataFrame:
    """Merge the days each id was seen into intervals of window end days that see it."""
    w = Window.partitionBy(*by, id_col).orderBy(day)
    marked = (seen.withColumn("_end", last_day(F.col(day)))
              .withColumn("_prev_end", F.lag("_end").over(w))
              .withColumn("_new", (F.col("_prev_end").isNull()
                                   | (F.col(day) > F.col("_prev_end"))).cast("int"))
              .withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return marked.groupBy(*by, id_col, "_run").agg(F.min(day).alias("_start"),
                                                   F.max("_end").alias("_end"))


def rolling_distinct(events: DataFrame, day: str, id_col: str, spine: DataFrame,
                     spine_day: str, last_day: DayFn, out: str,
                     by: list[str] | None = None) -> DataFrame:
    """Exact number of distinct non-null ids seen in the window of each spine day.

    ``last_day(x)`` is the last window end day that still sees an event on day ``x``; it must
    not decrease as ``x`` grows. A spine day is reported when its window holds any event,
    null ids included (they count 0).
    """
    by = by or []
    seen = events.select(*by, day, id_col).distinct()
    counted = _intervals(seen.filter(F.col(id_col).isNotNull()), id_col, day, last_day, by)
    present = _intervals(seen.select(*by, day, F.lit(0).alias("_any")).distinct(), "_any", day,
                         last_day, by)

    def deltas(intervals: DataFrame, col: str) -> DataFrame:
        ups = intervals.select(*by, F.col("_start").alias(day), F.lit(1).alias(col))
        downs = intervals.select(*by, F.date_add("_end", 1).alias(day), F.lit(-1).alias(col))
        return ups.unionByName(downs)

    events_by_day = (deltas(counted, "_ids").withColumn("_windows", F.lit(0))
                     .unionByName(deltas(present, "_windows").withColumn("_ids", F.lit(0)))
                     .groupBy(*by, day).agg(F.sum("_ids").alias("_ids"),
                                            F.sum("_windows").alias("_windows")))
    totals = running_totals(events_by_day, day, ["_ids", "_windows"], spine, spine_day, by)
    return totals.filter(F.col("_windows") > 0).select(
        *by, spine_day, F.col("_ids").cast("bigint").alias(out))


def sketch_distinct(events: DataFrame, day: str, id_col: str, spine: DataFrame, spine_day: str,
                    window_days: int, out: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct ids over the trailing ``window_days`` days ending on each spine day.

    One HLL sketch per day is copied to the ``window_days`` window ends that see it and the
    copies are merged per end day; only one row per day and offset is shuffled.
    """
    daily = events.groupBy(day).agg(F.hll_sketch_agg(id_col, lg_config_k).alias("_sketch"))
    spread = daily.select(F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))).alias("_k"),
                          day, "_sketch").select(
        F.date_add(day, F.col("_k")).alias(spine_day), "_sketch")
    merged = (spread.join(spine.select(spine_day), spine_day, "left_semi")
              .groupBy(spine_day).agg(F.hll_union_agg("_sketch", True).alias("_sketch")))
    return merged.select(spine_day, F.hll_sketch_estimate("_sketch").cast("bigint").alias(out))
