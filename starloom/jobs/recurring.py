"""The whole build as a schedule runs it, each run going on from the tables the last one stored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.times import ntz
from starloom.jobs import metrics
from starloom.jobs.build import build_star_schema
from starloom.jobs.checks import log_failures
from starloom.jobs.context import StarModels
from starloom.jobs.loads import SNAPSHOT_KEY, new_root, order_items_table, snapshot_run, upsert_order_items
from starloom.jobs.oracle import landed_before, star_sql
from starloom.operators.loads import cursor_value
from starloom.operators.quality import union_all
from starloom.operators.snapshot import HistoryTable
from starloom.operators.storage import RunTable
from starloom.plans.staging import stage_line_rows
from starloom.sources.current import current_lines, current_orders, loaded_before

RUN_TIMES = [dt.datetime(2025, 5, 1), dt.datetime(2025, 6, 1), dt.datetime(2025, 7, 1)]
# The models that follow the landed rows: published name, attribute and the column with net sales.
REPORTED = [("int_order_items", "order_items", "net_item_sales_amount"),
            ("fct_orders", "fct_orders", "net_item_sales_amount"),
            ("fct_order_items", "fct_order_items", "net_item_sales_amount"),
            ("fct_agg_customer_orders", "agg_customer_orders", "total_net_sales"),
            ("fct_agg_supplier_orders", "agg_supplier_orders", "total_net_sales"),
            ("fct_agg_monthly_gross_revenue", "agg_monthly_gross_revenue", None),
            ("fct_agg_returned_orders_by_month", "agg_returned_orders_by_month", None)]


def _report(name: str, model: DataFrame, run_at: dt.datetime, net_sales: str | None) -> DataFrame:
    net = F.sum(net_sales) if net_sales else F.lit(None)
    return model.agg(F.count(F.lit(1)).alias("row_count"), net.cast("decimal(38,3)").alias("net_sales")) \
        .select(ntz(run_at).alias("run_at"), F.lit(name).alias("model_name"), "row_count", "net_sales")


def land_new_rows(table: RunTable, raw: DataFrame, run: int, run_at: dt.datetime) -> DataFrame:
    """The raw rows landed before ``run_at``, split by their order.

    A run deals out and stores only the rows that landed after those of the runs before it.
    """
    if run not in table.runs():
        new, before = loaded_before(raw, ntz(run_at)), table.rows(run - 1)
        newest = None if before is None else cursor_value(before, "loaded_at")
        if newest is not None:
            new = new.filter(F.col("loaded_at") > ntz(newest))
        table.write(new.repartition(table.split_by), run)
    return table.rows(run).drop(RunTable.RUN)


def run_build(spark: SparkSession, location: str, root: str, run: int, run_at: dt.datetime) -> None:
    """One scheduled build over the orders and lines landed before ``run_at``.

    The landed rows are kept split by order, so that every later step by order finds them in place.
    Order lines are loaded incrementally and the order history gains one snapshot; facts and
    aggregates are built anew from the stored lines, so a line that the load missed is missing there
    too. Every step keeps what it stored under the run's number: a stopped run goes on where it
    stopped, and a completed one changes nothing when it is repeated.
    """
    reports = RunTable(spark, f"{root}/build_reports")
    if run in reports.runs():
        return
    raw = StarModels(spark, location)
    landed = {t: land_new_rows(RunTable(spark, f"{root}/{t}", split_by=key), raw.raw(t), run, run_at)
              for t, key in (("raw_orders", SNAPSHOT_KEY), ("raw_lineitem", "l_orderkey"))}
    lines = order_items_table(spark, root)
    history = HistoryTable(spark, f"{root}/orders_snapshot", split_by=SNAPSHOT_KEY)
    if run not in lines.runs():
        upsert_order_items(lines, landed["raw_orders"], landed["raw_lineitem"], dealt=True)
    if run > history.runs():
        snapshot_run(history, current_orders(landed["raw_orders"]), run_at)

    models = StarModels(spark, location, raw=landed, as_of=run_at.date())
    models.stg_line_items = stage_line_rows(current_lines(landed["raw_lineitem"], dealt=True))
    models.order_items = lines.read()
    build_star_schema(spark, location, models=models, kept={"int_order_items": lines})
    for export in (metrics.export_monthly_revenue_summary, metrics.export_sales_metrics_by_region,
                   metrics.export_cumulative_revenue):
        export(spark, location, models)
    log_failures(models, run_at, RunTable(spark, f"{root}/test_failure_history"), run)
    reports.write(union_all([_report("orders_snapshot", history.read(), run_at, None)] + [
        _report(name, getattr(models, attribute), run_at, net) for name, attribute, net in REPORTED]), run)


def run_recurring_builds(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Three monthly builds in a row; per run and model, its rows and net sales after the run."""
    root = new_root(spark, "recurring_builds", root)
    for run, run_at in enumerate(RUN_TIMES, start=1):
        run_build(spark, location, root, run, run_at)
    return RunTable(spark, f"{root}/build_reports").read()


def _runs_sql() -> str:
    steps, reports = [], []
    for k, run_at in enumerate(RUN_TIMES, start=1):
        lines = landed_before(star_sql("SELECT * FROM order_items"), str(run_at))
        orders = landed_before(star_sql("SELECT order_key, order_date FROM stg_orders"), str(run_at))
        if k == 1:
            steps += [f"lines_1 AS MATERIALIZED ({lines})",
                      f"history_1 AS MATERIALIZED (SELECT *, 1 AS versions FROM ({orders}))"]
        else:
            last = k - 1
            steps += [
                f"new_{k} AS MATERIALIZED (SELECT * FROM ({lines}) "
                f"WHERE order_date >= (SELECT max(order_date) FROM lines_{last}))",
                f"lines_{k} AS MATERIALIZED (FROM new_{k} UNION ALL FROM lines_{last} "
                f"WHERE order_item_key NOT IN (SELECT order_item_key FROM new_{k}))",
                f"history_{k} AS MATERIALIZED (SELECT o.order_key, "
                f"greatest(o.order_date, h.order_date) AS order_date, CASE WHEN h.order_key IS NULL THEN 1 "
                f"WHEN o.order_date > h.order_date THEN h.versions + 1 ELSE h.versions END AS versions "
                f"FROM ({orders}) o LEFT JOIN history_{last} h ON o.order_key = h.order_key)"]
        steps.append(f"sold_{k} AS MATERIALIZED (SELECT l.* FROM lines_{k} l JOIN offers USING (part_key, supplier_key))")
        month = "count(DISTINCT date_trunc('month', order_date)), NULL"
        net = "sum(net_item_sales_amount)"
        for name, values, source in [
                ("int_order_items", f"count(*), {net}", f"lines_{k}"),
                ("orders_snapshot", "sum(versions), NULL", f"history_{k}"),
                ("fct_orders", f"count(DISTINCT order_key), {net}", f"lines_{k}"),
                ("fct_order_items", f"count(*), {net}", f"sold_{k}"),
                ("fct_agg_customer_orders", f"count(DISTINCT customer_key), {net}",
                 f"sold_{k} SEMI JOIN customers USING (customer_key)"),
                ("fct_agg_supplier_orders", f"count(DISTINCT supplier_key), {net}",
                 f"sold_{k} SEMI JOIN suppliers USING (supplier_key)"),
                ("fct_agg_monthly_gross_revenue", month, f"sold_{k}"),
                ("fct_agg_returned_orders_by_month", month, f"sold_{k}")]:
            reports.append(f"SELECT TIMESTAMP '{run_at}', '{name}', {values} FROM {source}")
    lookups = [f"{name} AS MATERIALIZED ({star_sql(select)})" for name, select in [
        ("offers", "SELECT part_key, supplier_key FROM part_suppliers_v2"),
        ("customers", "SELECT customer_key FROM dim_customers"),
        ("suppliers", "SELECT supplier_key FROM dim_suppliers")]]
    return (f"WITH {', '.join(lookups + steps)}, reports(run_at, model_name, row_count, net_sales) AS "
            f"({' UNION ALL '.join(reports)}) SELECT run_at, model_name, CAST(row_count AS BIGINT) AS row_count, "
            "CAST(net_sales AS DECIMAL(38,3)) AS net_sales FROM reports")


RUN_RECURRING_BUILDS_SQL = _runs_sql()
