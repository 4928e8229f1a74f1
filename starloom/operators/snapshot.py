"""Type-2 history: versions of keyed rows with half-open validity intervals.

Columns added to the source's: ``scd_id`` (hash of key and ``valid_from``), ``updated_at``,
``valid_from`` and ``valid_to`` (null while the version is current).

A run stores only the versions that it closes or opens, as one partition of a table whose state is
the newest row per version. Closing a version is a newer row of it with its ``valid_to``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import surrogate_key
from starloom.functions.times import ntz
from starloom.operators.storage import RunTable, store
from starloom.sources.current import latest_per_key

META = ["scd_id", "updated_at", "valid_from", "valid_to"]


def _opened(rows: DataFrame, key: str, valid_from: Column, run_at: Column) -> DataFrame:
    """Rows as open versions; the run's time tells apart versions that start at the same time."""
    return (rows.withColumn("valid_from", valid_from)
            .withColumn("scd_id", surrogate_key(key, "valid_from", run_at))
            .withColumn("valid_to", F.lit(None).cast("timestamp_ntz")))


def scd2_changes(history: DataFrame | None, source: DataFrame, key: str, updated_at: Column,
                 run_at: dt.datetime, invalidate_deletes: bool = True) -> DataFrame:
    """The versions closed and opened by merging one complete extract taken at ``run_at``.

    * a new key opens a version at its ``updated_at``;
    * a strictly later ``updated_at`` closes the open version at that time and opens another;
      an equal or earlier one changes nothing, whatever else changed;
    * with ``invalidate_deletes``, an open key missing from the extract is closed at ``run_at``;
    * a key that returns after being closed opens a version at the later of its
      ``updated_at`` and its last ``valid_to``, so versions never overlap.
    """
    values = source.columns
    extract = source.withColumn("updated_at", updated_at.cast("timestamp_ntz"))
    columns, run_ts = values + META, ntz(run_at)
    if history is None:
        return _opened(extract, key, F.col("updated_at"), run_ts).select(*columns)

    o = history.filter("valid_to IS NULL").select(*[F.col(c).alias(f"o_{c}") for c in columns])
    s = extract.select(*[F.col(c).alias(f"s_{c}") for c in values + ["updated_at"]])
    joined = o.join(s, F.col(f"o_{key}") == F.col(f"s_{key}"), "full_outer")
    has_open, has_src = F.col(f"o_{key}").isNotNull(), F.col(f"s_{key}").isNotNull()
    # A null time on either side is never newer.
    newer = has_open & has_src & F.coalesce(F.col("s_updated_at") > F.col("o_updated_at"),
                                            F.lit(False))
    closing = newer | (has_open & ~has_src & F.lit(invalidate_deletes))
    closed = joined.filter(closing).select(
        *[F.col(f"o_{c}").alias(c) for c in values + ["scd_id", "updated_at", "valid_from"]],
        F.when(newer, F.col("s_updated_at")).otherwise(run_ts).alias("valid_to"))

    opened = joined.filter(newer | (has_src & ~has_open)).select(
        *[F.col(f"s_{c}").alias(c) for c in values + ["updated_at"]])
    ends = history.filter("valid_to IS NOT NULL").select(key, "valid_to")
    last_end = (opened.select(key).join(ends, key).groupBy(key).agg(F.max("valid_to").alias("last_end")))
    start = F.greatest("updated_at", F.coalesce("last_end", "updated_at"))
    fresh = _opened(opened.join(last_end, key, "left"), key, start, run_ts)
    return closed.select(*columns).unionByName(fresh.select(*columns))


class HistoryTable:
    """Stored type-2 history. Split by the source's key, its versions meet an extract in place."""

    def __init__(self, spark, path: str, split_by: str | None = None):
        self.table = RunTable(spark, path, key="scd_id", split_by=split_by)

    def runs(self) -> int:
        return max(self.table.runs(), default=0)

    def read(self) -> DataFrame | None:
        return self.table.read()

    def merge(self, source: DataFrame, key: str, updated_at: Column, run_at: dt.datetime,
              invalidate_deletes: bool = True) -> int:
        """Merge one extract as the next run; returns the run number.

        The stored rows are dealt out by the source's key, on which they then meet the extract,
        unless they are split by it.
        """
        history = self.table.rows()
        if history is not None:
            dealt = history if self.table.split_by == key else history.repartition(key)
            history = latest_per_key(dealt, [key, "scd_id"], RunTable.RUN)
        changes = scd2_changes(history, source, key, updated_at, run_at, invalidate_deletes)
        if history is not None and self.table.split_by:
            # A split table is written through the catalog, which refuses rows that still read the table.
            changes = self.table.spark.read.parquet(store(changes, f"{self.table.path}_changes")).repartition(key)
        return self.table.write(changes)


def at_time(rows: DataFrame, key: str, time: Column, history: DataFrame, history_key: str,
            values: dict[str, str]) -> DataFrame:
    """Add to each row the version of its key that was valid at ``time``.

    ``values`` maps columns of the history to their new names; ``version_from`` and ``superseded``
    (whether the version has ended since) are added too. A version counts from its ``valid_from``
    on and up to, not including, its ``valid_to``. As versions of a key never overlap, rows are
    neither multiplied nor dropped; those without a version get nulls.
    """
    versions = history.select(F.col(history_key).alias("version_key"), "valid_to",
                              F.col("valid_from").alias("version_from"),
                              *[F.col(c).alias(name) for c, name in values.items()])
    valid = ((F.col(key) == F.col("version_key")) & (F.col("version_from") <= F.col("version_time"))
             & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("version_time"))))
    ended = F.when(F.col("version_key").isNotNull(), F.col("valid_to").isNotNull())
    return (rows.withColumn("version_time", time.cast("timestamp_ntz")).join(versions, valid, "left")
            .withColumn("superseded", ended).drop("version_key", "version_time", "valid_to"))


def midnight(date_col: str) -> Column:
    """A date column as a timestamp at midnight, the versioning time of an order."""
    return F.col(date_col).cast("timestamp_ntz")
