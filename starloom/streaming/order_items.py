"""Streaming upsert of priced order lines, and monthly gross revenue kept current.

Lines and orders arrive as two streams, in any order. Per order, the stream's state holds the
newest version of the order and of each of its lines, and nothing else: repeats and corrections
don't make it grow. A line that arrives before its order is emitted when the order arrives, a newer
version of either side emits the pairs it changes, and repeats and older versions emit nothing.
Each pair carries the landing times of its line and order versions.

Every micro-batch is written, under its batch id, to a keyed log; a replayed batch overwrites
its own files, so a restart neither loses nor doubles rows. The current table is the log
reduced to the newest (line, order) version pair per key, so an older version that arrives
late never replaces a newer one. Month totals are updated after each batch by difference: for
the keys in the batch, their newest rows before the batch are subtracted and their newest rows
after it are added, which stays exact when a correction moves a line to another month and
touches only the log rows of those keys.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from starloom.operators.storage import RunTable
from starloom.plans.intermediate import ORDER_ITEM_COLUMNS, line_side, order_side, price_lines
from starloom.plans.staging import stage_line_rows, stage_orders_rows
from starloom.sources.current import latest_per_key
from starloom.streaming.sources import read_raw_stream

VERSION_COLUMNS = ("_line_loaded_at", "_order_loaded_at")
LANDED = "loaded_at"
# The part of an order that is the order itself; its lines go by their numbers.
ORDER = "order"
# Orders whose keys lie this close share an entry of the state: they mostly land together, and
# Spark's cost per entry is far above that of a row.
KEYS_TOGETHER = 64


def _versions(side: DataFrame, part: Column) -> DataFrame:
    """Rows of one side as text, with their order, their part of it and their landing time."""
    values = [c for c in side.columns if c != LANDED]
    return side.filter("order_key IS NOT NULL").select(
        F.floor(F.col("order_key") / KEYS_TOGETHER).alias("entry"), "order_key",
        F.coalesce(part, F.lit("")).alias("part"),
        F.coalesce(F.col(LANDED).cast("string"), F.lit("")).alias("landed_at"),
        F.to_json(F.struct(*values)).alias("version"))


def newest_pairs():
    """The state function: keep the newest versions of some orders and return the pairs that change.

    Landing times compare as text, since ISO times sort that way. The function is nested so that
    executors get it with the query and needn't have this package.
    """
    order_part = ORDER

    def changed_pairs(key, batches, state):
        versions = json.loads(state.get[0]) if state.exists else {}
        changed = {}
        for rows in batches:
            for order, part, landed_at, version in zip(rows["order_key"].astype(str), rows["part"],
                                                       rows["landed_at"], rows["version"]):
                known = versions.setdefault(order, {})
                if part not in known or landed_at > known[part][0]:
                    known[part] = (landed_at, version)
                    changed.setdefault(order, set()).add(part)
        if changed:
            state.update((json.dumps(versions),))
        pairs = []
        for order, parts in changed.items():
            known = versions[order]
            if order_part in known:
                lines = known if order_part in parts else parts
                pairs += [(*known[line], *known[order_part]) for line in lines if line != order_part]
        if pairs:
            yield pd.DataFrame(pairs, columns=["line_landed_at", "line", "order_landed_at", "order"])

    return changed_pairs


def priced_pair_stream(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Join line and order streams and price each pair of newest versions that a batch changes."""
    orders = order_side(stage_orders_rows(orders, keep=(LANDED,)), (LANDED,))
    lines = line_side(stage_line_rows(lines, keep=(LANDED,)), (LANDED,))
    versions = _versions(orders, F.lit(ORDER)).unionByName(
        _versions(lines, F.col("line_number").cast("string")))
    pairs = versions.groupBy("entry").applyInPandasWithState(
        newest_pairs(), "line_landed_at string, line string, order_landed_at string, order string",
        "versions string", "append", GroupStateTimeout.NoTimeout)
    read = pairs.select(
        F.col("line_landed_at").cast("timestamp_ntz").alias("_line_loaded_at"),
        F.col("order_landed_at").cast("timestamp_ntz").alias("_order_loaded_at"),
        F.from_json("line", lines.drop(LANDED).schema).alias("line"),
        F.from_json("order", orders.drop(LANDED, "order_key").schema).alias("order"))
    return price_lines(read.select(*VERSION_COLUMNS, "line.*", "order.*")).select(
        *ORDER_ITEM_COLUMNS, *VERSION_COLUMNS)


def current_order_items(log: DataFrame) -> DataFrame:
    """The newest version pair per order line, with the order_items columns."""
    newest = latest_per_key(log.select(*ORDER_ITEM_COLUMNS, *VERSION_COLUMNS),
                            ["order_item_key"], list(VERSION_COLUMNS))
    return newest.select(*ORDER_ITEM_COLUMNS)


def monthly_gross_revenue(items: DataFrame) -> DataFrame:
    return (items.groupBy(F.trunc("order_date", "month").alias("order_month"))
            .agg(F.sum("gross_item_sales_amount").alias("gross_revenue"),
                 F.count(F.lit(1)).alias("line_count")))


class OrderItemsStream:
    """The stream's storage: the keyed log, the month totals and the checkpoint."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log = RunTable(spark, f"{self.root}/log")
        self.totals = RunTable(spark, f"{self.root}/monthly_gross_revenue", "order_month")
        self.checkpoint = f"{self.root}/_checkpoint"

    def read_log(self, upto: int | None = None) -> DataFrame | None:
        return self.log.rows(upto)

    def current(self) -> DataFrame:
        log = self.read_log()
        if log is None:
            return self.spark.createDataFrame([], _ITEMS_SCHEMA)
        return current_order_items(log)

    def _month_sums(self, log: DataFrame | None, keys: DataFrame, sign: int) -> DataFrame | None:
        if log is None:
            return None
        newest = current_order_items(log.join(keys, "order_item_key", "left_semi"))
        sums = monthly_gross_revenue(newest)
        return sums.select("order_month", (F.col("gross_revenue") * sign).alias("gross_revenue"),
                           (F.col("line_count") * sign).alias("line_count"))

    def write_batch(self, batch: DataFrame, batch_id: int, keep_totals: bool) -> None:
        """Append one micro-batch to the log, then publish the month totals it changes.

        Everything is read as of the previous batch, so a replayed batch rewrites the same
        log part and the same totals version.
        """
        number = batch_id + 1
        self.log.write(batch, number)
        if not keep_totals:
            return
        keys = self.read_log().filter(F.col(RunTable.RUN) == number).select("order_item_key").distinct()
        before = self.totals.rows(upto=number - 1)
        if before is not None:
            before = latest_per_key(before, ["order_month"], RunTable.RUN).drop(RunTable.RUN)
        parts = [self._month_sums(self.read_log(upto=number - 1), keys, -1),
                 self._month_sums(self.read_log(upto=number), keys, 1), before]
        changes = [p for p in parts if p is not None]
        stacked = changes[0]
        for more in changes[1:]:
            stacked = stacked.unionByName(more)
        totals = (stacked.groupBy("order_month")
                  .agg(F.sum("gross_revenue").cast("decimal(22,2)").alias("gross_revenue"),
                       F.sum("line_count").cast("bigint").alias("line_count")))
        self.totals.write(totals, number)

    def month_totals(self) -> DataFrame | None:
        """The months that have lines, or None before the first batch."""
        totals = self.totals.read()
        return None if totals is None else totals.filter(F.col("line_count") != 0)

    def run(self, orders: DataFrame, lines: DataFrame, keep_totals: bool = False):
        """Start the stream; with the available-now trigger it stops once all files are read."""
        pairs = priced_pair_stream(orders, lines)
        return (pairs.writeStream
                .foreachBatch(lambda df, batch_id: self.write_batch(df, batch_id, keep_totals))
                .option("checkpointLocation", self.checkpoint)
                .trigger(availableNow=True)
                .start())


def run_order_items_stream(spark: SparkSession, location: str, root: str,
                           keep_totals: bool = False) -> OrderItemsStream:
    """Read all landed line and order files as streams and upsert them; wait for the end."""
    stream = OrderItemsStream(spark, root)
    query = stream.run(read_raw_stream(spark, location, "raw_orders"),
                       read_raw_stream(spark, location, "raw_lineitem"), keep_totals)
    query.awaitTermination()
    return stream


_ITEMS_SCHEMA = (
    "order_item_key string, order_key bigint, customer_key bigint, part_key bigint, "
    "supplier_key bigint, order_date date, order_status_code string, is_return boolean, "
    "line_number bigint, order_item_status_code string, ship_date date, commit_date date, "
    "receipt_date date, ship_mode string, extended_price decimal(12,2), quantity bigint, "
    "base_price decimal(16,3), discount_percentage decimal(12,2), "
    "discounted_price decimal(16,3), gross_item_sales_amount decimal(12,2), "
    "discounted_item_sales_amount decimal(16,3), item_discount_amount decimal(16,3), "
    "tax_rate decimal(12,2), item_tax_amount decimal(16,3), net_item_sales_amount decimal(16,3)")
