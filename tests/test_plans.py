"""Plan shape: built-in expressions only, no cartesian products, pruning reaches the scan."""

import contextlib
import datetime as dt
import io
import re

import pytest

from starloom.jobs import metrics, reports
from starloom.jobs.context import StarModels
from starloom.jobs.models import to_publish
from starloom.plans.backfill import monthly_deltas


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("model", ["fct_orders", "fct_order_items", "dim_customers",
                                   "agg_customer_orders", "agg_supplier_orders"])
def test_models_use_no_python_and_no_cartesian(spark, small, model):
    text = plan_text(getattr(StarModels(spark, small), model))
    assert not [f for f in FORBIDDEN if f in text]


@pytest.mark.parametrize("job", [metrics.weekly_customers, metrics.monthly_customers,
                                 metrics.cumulative_revenue_ttm_by_region,
                                 metrics.approx_weekly_customers,
                                 reports.line_sales_by_order_priority])
def test_window_metrics_use_no_python_and_no_cartesian(spark, small, job):
    text = plan_text(job(spark, small))
    assert not [f for f in FORBIDDEN if f in text]


def test_line_scan_reads_only_needed_columns(spark, small):
    text = plan_text(reports.sales_by_ship_month_and_mode(spark, small))
    line_scans = [line for line in text.splitlines()
                  if line.startswith("ReadSchema") and "l_orderkey" in line]
    assert line_scans and all("l_comment" not in s and "l_shipinstruct" not in s
                              for s in line_scans)


def test_incremental_cursor_filter_reaches_the_scan(spark, small):
    import datetime as dt

    from starloom.plans.intermediate import order_items_since
    from starloom.sources.raw import read_raw
    df = order_items_since(read_raw(spark, small, "raw_orders"),
                           read_raw(spark, small, "raw_lineitem"), dt.date(2025, 1, 1))
    assert "GreaterThanOrEqual(o_orderdate,2025-01-01)" in plan_text(df)


def test_order_lines_are_shuffled_once(spark, small):
    """One exchange for the lines and one for the orders, also where neither can be broadcast."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        plan = StarModels(spark, small).order_items._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    assert plan.count("Exchange hashpartitioning") == 2


def test_pairs_of_parts_are_counted_by_more_tasks_over_more_lines(spark, small, monkeypatch):
    monkeypatch.setattr(reports, "LINES_A_TASK", 10)
    lines = StarModels(spark, small).raw("raw_lineitem").count()
    text = reports.parts_bought_together(spark, small)._jdf.queryExecution().toString()
    assert re.search(rf"hashpartitioning\(order_key#\d+L, {-(-lines // 10)}\)", text)


def test_backfill_deals_out_lines_once(spark, small):
    raw = StarModels(spark, small).raw
    text = plan_text(monthly_deltas(raw("raw_orders"), raw("raw_lineitem"), dt.date(2020, 1, 1), 0, 66))
    shuffles = re.findall(r"hashpartitioning\((.*)", text)
    assert shuffles and not [s for s in shuffles if "l_linenumber" in s]


def test_hashed_keys_and_amounts_are_added_after_the_shuffles(spark, small):
    lines = StarModels(spark, small).offered_lines
    assert not {"order_item_key", "net_item_sales_amount"} & set(lines.columns)
    assert "rangepartitioning" not in plan_text(to_publish(StarModels(spark, small), "order_items")["df"])
