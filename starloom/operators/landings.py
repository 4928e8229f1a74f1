"""Watch what lands in a table per day: volume, pace, values and missing values against earlier loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Loads before the judged one that it is compared with, and how many there must be at least.
EARLIER_LOADS = 28
FEWEST_LOADS = 7
# Distance from the usual value, in usual distances, beyond which a load is out of the ordinary.
UNUSUAL_SCORE = 6.0
# Turns a median distance from the median into a standard deviation of normal values.
MAD_TO_DEVIATION = 1.4826


def daily_measures(df: DataFrame, loaded_at: str, values: list[str]) -> DataFrame:
    """What landed per day: one row per day and measure, from one pass over the columns involved.

    Measures are ``rows``, ``days_since_last_load``, and per value column its mean and its share of
    nulls. ``size``, ``total`` and ``squares`` tell how much chance there is in a mean or a share.
    """
    day = F.col(loaded_at).cast("date").alias("load_day")
    doubles = df.select(day, *[F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(values)])
    sums = [f(F.col(f"v{i}")).alias(f"{name}{i}") for i in range(len(values))
            for name, f in (("n", F.count), ("t", F.sum), ("s", lambda v: F.sum(v * v)))]
    days = (doubles.filter("load_day IS NOT NULL").groupBy("load_day").agg(F.count(F.lit(1)).alias("rows"), *sums)
            .withColumn("gap", F.date_diff("load_day", F.lag("load_day").over(Window.orderBy("load_day")))))

    def measure(name: str, kind: str, value: Column, size: Column | None = None,
                total: Column | None = None, squares: Column | None = None) -> Column:
        parts = {"value": value, "size": size, "total": total, "squares": squares}
        return F.struct(F.lit(name).alias("measure"), F.lit(kind).alias("kind"), *[
            (F.lit(None) if part is None else part).cast("double").alias(c) for c, part in parts.items()])

    rows = F.col("rows")
    measures = [measure("rows", "count", rows), measure("days_since_last_load", "count", F.col("gap"))]
    for i, c in enumerate(values):
        filled, nulls = F.col(f"n{i}"), rows - F.col(f"n{i}")
        measures += [measure(f"mean {c}", "mean", F.col(f"t{i}") / F.nullif(filled, F.lit(0)), filled,
                             F.col(f"t{i}"), F.col(f"s{i}")),
                     measure(f"null share of {c}", "share", nulls / rows, rows, nulls, nulls)]
    return days.select("load_day", F.inline(F.array(*measures))).filter("value IS NOT NULL")


def judge_loads(measures: DataFrame, by: list[str]) -> DataFrame:
    """Score each day's measures against the loads before it, never against later ones.

    The usual value is the median of the earlier loads, so that one odd load does not hide the next. The
    usual distance is their median distance from it, but at least what chance alone gives: the root of
    a count, or the standard error of a mean or share over as many rows as landed (for a share no less
    than one row, so a single null is no event). A load with too few before it has no score. There is one row per load and measure here, whatever the table's size.
    """
    earlier = Window.partitionBy(*by, "measure").orderBy("load_day").rowsBetween(-EARLIER_LOADS, -1)

    def median(values: Column) -> Column:
        ordered, size = F.array_sort(values), F.size(values)
        return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2

    size, total, squares = [F.sum(c).over(earlier) for c in ("size", "total", "squares")]
    share = (total + 1) / (size + 2)
    variance = F.when(F.col("kind") == "share", share * (1 - share)) \
        .otherwise(F.greatest(squares / size - (total / size) * (total / size), F.lit(0.0)))
    scored = (measures.withColumn("before", F.collect_list("value").over(earlier))
              .withColumn("chance", F.sqrt(variance / F.col("size")))
              .withColumn("chance", F.when(F.col("kind") == "share", F.greatest("chance", 1 / F.col("size")))
                          .otherwise(F.col("chance")))
              .withColumn("earlier_loads", F.size("before")).withColumn("usual", median(F.col("before")))
              .withColumn("distance", median(F.transform("before", lambda v: F.abs(v - F.col("usual"))))))
    chance = F.when(F.col("kind") == "count", F.sqrt(F.greatest("usual", F.lit(1.0)))).otherwise(F.col("chance"))
    spread = F.greatest(F.col("distance") * MAD_TO_DEVIATION, chance)
    off = F.col("value") - F.col("usual")
    score = F.when(F.col("earlier_loads") >= FEWEST_LOADS,
                   F.when(off == 0, 0.0).when(spread == 0, F.lit(float("inf")) * F.signum(off)).otherwise(off / spread))
    return scored.withColumn("score", score).select(
        *by, "load_day", "measure", "value", "usual", "earlier_loads", "score",
        F.coalesce(F.abs("score") > UNUSUAL_SCORE, F.lit(False)).alias("is_unusual"))
