"""Load jobs: incremental upsert, insert-only append, type-2 snapshots, replays and backfills.

State is kept in catalog tables with one partition per run (``starloom.operators.storage``): a
rerun starts from the last completed run, and a run stopped mid-write is simply written again.
Each job call works in a fresh folder of its own, so the scenarios start from an empty target;
give it the folder of an earlier call to go on from there.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import same_within
from starloom.functions.times import ntz
from starloom.jobs.context import StarModels, warehouse_dir
from starloom.jobs.oracle import star_sql
from starloom.operators.loads import (
    SchemaChangeError, cursor_value, insert_new_rows, refuse_duplicate_keys, refuse_schema_change,
)
from starloom.operators.snapshot import HistoryTable, at_time, midnight
from starloom.operators.storage import RunTable, store
from starloom.plans.backfill import LOAD_MONTH, monthly_deltas
from starloom.plans import marts
from starloom.plans.intermediate import order_items, order_items_since
from starloom.plans.revisions import (
    ORDER_VALUE_COLUMNS, apply_revisions, latest_revisions,
)
from starloom.plans.staging import stage_line_rows, stage_orders_rows
from starloom.sources.current import current_lines, current_orders, loaded_before
from starloom.sources.raw import read_raw

log = logging.getLogger(__name__)

# Landing time before which the first incremental run sees the raw rows.
FIRST_LOAD_CUT = "2025-01-01 00:00:00"
# First month of the monthly backfill, and how many months it loads at a time.
BACKFILL_START = dt.date(2020, 1, 1)
BACKFILL_MONTHS = 24
# Run times of the two-run snapshot, and first and last day of the daily replay.
SNAPSHOT_RUNS = (dt.datetime(2025, 7, 1), dt.datetime(2025, 7, 9))
REPLAY_FIRST_RUN = dt.datetime(2025, 7, 1)
REPLAY_LAST_DAY = dt.date(2025, 7, 9)


def new_root(spark: SparkSession, job: str, root: str | None) -> str:
    if root:
        return root
    import uuid
    return f"{warehouse_dir(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def upsert_order_items(table: RunTable, raw_orders: DataFrame, raw_lineitem: DataFrame, dealt: bool = False) -> None:
    """One incremental run: re-read from the target's newest order day, replace those keys.

    Raw rows that are ``dealt`` out by their order already stay where they are.
    """
    state = table.read()
    # The keys of one run are unique, so its rows are the state and need no reduction.
    loaded = table.rows() if len(table.runs()) == 1 else state
    delta = order_items_since(raw_orders, raw_lineitem,
                              None if state is None else cursor_value(loaded, "order_date"), dealt)
    refuse_schema_change(state, delta)
    # The key is made from the order and line number, so equal ones meet within their order.
    refuse_duplicate_keys(delta, ["order_key", "order_item_key"])
    table.write(delta)


def order_items_table(spark: SparkSession, root: str) -> RunTable:
    """The target of the incremental load in a run folder."""
    return RunTable(spark, f"{root}/order_items", "order_item_key", split_by="order_key")


def load_order_items_incremental(spark: SparkSession, location: str,
                                 root: str | None = None) -> DataFrame:
    """Two runs: rows landed before the first cut, then everything."""
    table = order_items_table(spark, new_root(spark, "order_items_incremental", root))
    orders, lines = read_raw(spark, location, "raw_orders"), read_raw(spark, location, "raw_lineitem")
    if len(table.runs()) < 1:
        upsert_order_items(table, loaded_before(orders, FIRST_LOAD_CUT), loaded_before(lines, FIRST_LOAD_CUT))
    if len(table.runs()) < 2:
        upsert_order_items(table, orders, lines)
    return table.read()


def backfill_table(spark: SparkSession, root: str) -> RunTable:
    """The backfill's target in a run folder; each run adds the deltas of a block of months."""
    return RunTable(spark, f"{root}/order_items_by_month", "order_item_key", newest_by=LOAD_MONTH)


def backfill_order_items_by_month(spark: SparkSession, location: str, root: str | None = None,
                                  stop_after: int | None = None) -> DataFrame:
    """Replay the incremental run once per landing month, as a monthly job would have.

    Months are loaded in blocks, each in one pass, and every delta row keeps its load month. So
    the target after any month is the newest row per key over the months up to it. A stopped
    backfill goes on with the block after the last completed one; ``stop_after`` ends it early.
    """
    table = backfill_table(spark, new_root(spark, "order_items_backfill", root))
    orders, lines = read_raw(spark, location, "raw_orders"), read_raw(spark, location, "raw_lineitem")
    newest = orders.select("loaded_at").unionByName(lines.select("loaded_at")).agg(F.max("loaded_at")).first()[0]
    if newest is None:
        return StarModels(spark, location).order_items.limit(0)
    months = (newest.year - BACKFILL_START.year) * 12 + newest.month - BACKFILL_START.month + 1
    for block in range(1, -(-months // BACKFILL_MONTHS) + 1):
        if stop_after is not None and block > stop_after:
            break
        if block not in table.runs():
            stored = table.rows()
            cursor = None if stored is None else cursor_value(stored, "order_date")
            first, last = (block - 1) * BACKFILL_MONTHS, min(block * BACKFILL_MONTHS, months) - 1
            table.write(monthly_deltas(orders, lines, BACKFILL_START, first, last, cursor), block)
            log.info("months %d to %d of %d loaded", first + 1, last + 1, months)
    return table.read().drop(LOAD_MONTH)


def insert_only_load(table: RunTable, batch: DataFrame, key: str) -> bool:
    """Append the batch rows whose key is new; refuse a batch whose schema differs.

    Tells whether there were any.
    """
    target = table.read()
    new_rows = insert_new_rows(target, batch, key)
    if target is not None and new_rows.isEmpty():
        return False
    table.write(new_rows)
    return True


def load_part_suppliers_batches(spark: SparkSession, batches: list[DataFrame],
                                root: str | None = None) -> DataFrame:
    """Load part-supplier batches in order with the insert-only rule; return the target."""
    table = RunTable(spark, f"{new_root(spark, 'part_suppliers_insert_only', root)}/part_suppliers")
    for batch in batches:
        insert_only_load(table, batch, "part_supplier_key")
    return table.read()


def reject_schema_change(spark: SparkSession, location: str,
                         root: str | None = None) -> DataFrame:
    """Load version 1 rows, then offer version 2 rows to the same target, which is refused."""
    models = StarModels(spark, location)
    table = RunTable(spark, f"{new_root(spark, 'part_suppliers_schema_change', root)}/part_suppliers")
    insert_only_load(table, models.part_suppliers_v1, "part_supplier_key")
    try:
        insert_only_load(table, models.part_suppliers_v2, "part_supplier_key")
    except SchemaChangeError as refused:
        log.warning("second batch refused: %s", refused)
    return table.read()


SNAPSHOT_KEY = "o_orderkey"


def snapshot_run(history: HistoryTable, extract: DataFrame, run_at: dt.datetime) -> None:
    """Merge one complete order extract into the stored history and commit it."""
    history.merge(extract.select(*ORDER_VALUE_COLUMNS), SNAPSHOT_KEY, midnight("o_orderdate"),
                  run_at, invalidate_deletes=True)


def _starting_orders(spark: SparkSession, location: str, folder: str) -> DataFrame:
    """The current orders, reduced once and stored in the run folder."""
    start = RunTable(spark, f"{folder}/current_orders")
    if not start.runs():
        start.write(current_orders(read_raw(spark, location, "raw_orders")))
    return start.read()


def snapshot_orders_history(spark: SparkSession, location: str,
                            root: str | None = None) -> DataFrame:
    """Two snapshot runs: current orders, then current orders with the change feed applied."""
    folder = new_root(spark, "orders_snapshot", root)
    history = HistoryTable(spark, f"{folder}/orders_history")
    revisions = read_raw(spark, location, "order_revisions")
    orders = _starting_orders(spark, location, folder)
    extracts = [orders, apply_revisions(orders, latest_revisions(revisions))]
    for index, (extract, run_at) in enumerate(zip(extracts, SNAPSHOT_RUNS), start=1):
        if index > history.runs():
            snapshot_run(history, extract, run_at)
    return history.read()


def order_terms_at_shipment(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Each order line with its order's customer, status and priority as they stood when it shipped."""
    history = snapshot_orders_history(spark, location, root)
    lines = StarModels(spark, location).stg_line_items.select("order_item_key", "order_key", "ship_date")
    terms = {"o_custkey": "customer_key", "o_orderstatus": "status_code", "o_orderpriority": "priority_code"}
    return at_time(lines, "order_key", F.col("ship_date"), history, "o_orderkey", terms).select(
        "order_item_key", "order_key", "ship_date", *terms.values(), "version_from", "superseded")


def replay_order_snapshots(spark: SparkSession, location: str,
                           root: str | None = None) -> DataFrame:
    """One snapshot run per day over the change feed, resuming after the last stored run.

    Every run applies the revisions changed before its day to the stored current orders.
    """
    folder = new_root(spark, "orders_snapshot_replay", root)
    history = HistoryTable(spark, f"{folder}/orders_history")
    revisions = read_raw(spark, location, "order_revisions")
    orders = _starting_orders(spark, location, folder)
    runs = [(REPLAY_FIRST_RUN, None)]
    day = REPLAY_FIRST_RUN.date() + dt.timedelta(days=1)
    while day <= REPLAY_LAST_DAY:
        run_at = dt.datetime.combine(day, dt.time())
        runs.append((run_at, ntz(run_at)))
        day += dt.timedelta(days=1)
    for index, (run_at, before) in enumerate(runs, start=1):
        if index <= history.runs():
            continue
        extract = (orders if before is None
                   else apply_revisions(orders, latest_revisions(revisions, before)))
        snapshot_run(history, extract, run_at)
    return history.read()


def repair_order_items(table: RunTable, correct: DataFrame, reports: str) -> DataFrame:
    """Write the missing and outdated lines into the stored table; return what was wrong.

    The differences are stored under ``reports`` before the table changes, as one run of it; a
    stop in between changes nothing, and the next call finds the same differences.
    """
    stored = table.read().alias("s")
    same = F.struct(*[F.col(f"c.{c}") for c in correct.columns]).eqNullSafe(
        F.struct(*[F.col(f"s.{c}") for c in correct.columns]))
    missing = F.col("s.order_item_key").isNull()
    drifted = (correct.alias("c")
               .join(stored, (F.col("c.order_key") == F.col("s.order_key"))
                     & same_within(F.col("c.order_item_key"), F.col("s.order_item_key")), "left")
               .filter(missing | ~same)
               .select("c.*", F.when(missing, "missing").otherwise("stale").alias("drift"),
                       F.col("s.net_item_sales_amount").alias("stored_net_amount")))
    report = table.spark.read.parquet(store(drifted, reports))
    if not report.isEmpty():
        table.write(report.select(*correct.columns))
    return report.select("order_item_key", "order_key", "order_date", "drift", "stored_net_amount",
                         F.col("net_item_sales_amount").alias("correct_net_amount"))


def repair_missed_order_items(spark: SparkSession, location: str,
                              root: str | None = None) -> DataFrame:
    """Mend the incrementally loaded order lines and list those that were missing or outdated."""
    root = new_root(spark, "order_items_repair", root)
    load_order_items_incremental(spark, location, root)
    return repair_order_items(order_items_table(spark, root), StarModels(spark, location).order_items,
                              f"{root}/repairs")


DELETED = "is_deleted"


def apply_changes_to_order_fact(table: RunTable, revisions: DataFrame,
                                raw_lineitem: DataFrame) -> None:
    """Rebuild the fact rows of revised orders only and append them to the stored fact.

    An order that was deleted or has no lines is marked as gone. The rows are one committed run,
    so readers see all of a feed's changes or none, and applying a feed again changes nothing.
    """
    latest = latest_revisions(revisions)
    orders = stage_orders_rows(latest.filter(F.col("op") != "D"))
    keys = orders.select(F.col("order_key").alias("l_orderkey"))
    lines = stage_line_rows(current_lines(raw_lineitem.join(keys, "l_orderkey", "left_semi")))
    facts = marts.fct_orders(orders, order_items(orders, lines))
    revised = latest.select(F.col("o_orderkey").alias("order_key"))
    table.write(revised.join(facts, "order_key", "left").withColumn(DELETED, F.col("order_count").isNull())
                .select(*table.read().columns))


def refresh_order_fact_from_changes(spark: SparkSession, location: str,
                                    root: str | None = None) -> DataFrame:
    """The stored order fact with the order change feed carried through."""
    table = RunTable(spark, f"{new_root(spark, 'order_fact', root)}/fct_orders", "order_key")
    models = StarModels(spark, location)
    if not table.runs():
        table.write(models.fct_orders.withColumn(DELETED, F.lit(False)))
    apply_changes_to_order_fact(table, models.raw("order_revisions"), models.raw("raw_lineitem"))
    return table.read().filter(~F.col(DELETED)).drop(DELETED)


REVISED_ORDERS = """
WITH newest AS (
  SELECT * FROM order_revisions
  QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY changed_at DESC, revision_id DESC) = 1
), revised_orders AS (
  SELECT * FROM raw_orders WHERE o_orderkey NOT IN (SELECT o_orderkey FROM newest)
  UNION ALL BY NAME
  SELECT * EXCLUDE (op, changed_at, revision_id), changed_at AS loaded_at FROM newest WHERE op <> 'D'
), """
REFRESH_ORDER_FACT_FROM_CHANGES_SQL = star_sql("SELECT * FROM fct_orders") \
    .replace("FROM raw_orders", "FROM revised_orders").replace("WITH ", REVISED_ORDERS.lstrip(), 1)
