"""Streaming jobs: final tables equal the batch answers, and restarts change nothing."""

import pytest

from starloom.jobs import streams
from starloom.streaming.order_items import run_order_items_stream
from tests.support import assert_same_rows


@pytest.mark.parametrize("data", ["small", "odd"])
def test_stream_upsert_equals_batch_order_items(spark, request, data, tmp_path):
    location = request.getfixturevalue(data)
    df = streams.stream_order_items_upsert(spark, location, root=str(tmp_path / "s"))
    assert_same_rows(df, location, streams.STREAM_ORDER_ITEMS_UPSERT_SQL)


def test_stream_restart_adds_nothing(spark, small, tmp_path):
    root = str(tmp_path / "s")
    first = run_order_items_stream(spark, small, root).current().count()
    again = run_order_items_stream(spark, small, root)
    assert again.current().count() == first
    assert_same_rows(again.current(), small, streams.STREAM_ORDER_ITEMS_UPSERT_SQL)


@pytest.mark.parametrize("data", ["small", "odd"])
def test_stream_monthly_revenue(spark, request, data, tmp_path):
    location = request.getfixturevalue(data)
    df = streams.stream_monthly_gross_revenue(spark, location, root=str(tmp_path / "m"))
    assert_same_rows(df, location, streams.STREAM_MONTHLY_GROSS_REVENUE_SQL)


@pytest.mark.parametrize("data", ["small", "odd"])
def test_revision_stream(spark, request, data, tmp_path):
    location = request.getfixturevalue(data)
    df = streams.apply_order_revisions_stream(spark, location, root=str(tmp_path / "r"))
    assert_same_rows(df, location, streams.APPLY_ORDER_REVISIONS_STREAM_SQL)


def test_stream_out_of_order_arrival(spark, odd, tmp_path):
    """Lines land before their orders, and newer order versions before older ones."""
    from pyspark.sql import functions as F
    from starloom.sources.raw import read_raw

    landing = tmp_path / "landing"
    orders_dir, lines_dir = str(landing / "raw_orders.parquet"), str(landing / "raw_lineitem.parquet")
    orders, lines = read_raw(spark, odd, "raw_orders"), read_raw(spark, odd, "raw_lineitem")
    cut = orders.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    root = str(tmp_path / "stream")
    lines.write.parquet(lines_dir)
    orders.limit(0).write.parquet(orders_dir)
    assert run_order_items_stream(spark, str(landing), root).current().count() == 0
    orders.filter(F.col("loaded_at") >= cut).write.mode("append").parquet(orders_dir)
    run_order_items_stream(spark, str(landing), root)
    orders.filter(F.col("loaded_at") < cut).write.mode("append").parquet(orders_dir)
    final = run_order_items_stream(spark, str(landing), root).current()
    assert_same_rows(final, odd, streams.STREAM_ORDER_ITEMS_UPSERT_SQL)


def test_stream_month_totals_across_batches(spark, odd, tmp_path):
    """Totals updated by difference over several batches equal the batch answer."""
    from pyspark.sql import functions as F
    from starloom.sources.raw import read_raw

    landing = tmp_path / "landing"
    orders_dir, lines_dir = str(landing / "raw_orders.parquet"), str(landing / "raw_lineitem.parquet")
    orders, lines = read_raw(spark, odd, "raw_orders"), read_raw(spark, odd, "raw_lineitem")
    cut = lines.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    root = str(tmp_path / "stream")
    lines.filter(F.col("loaded_at") >= cut).write.parquet(lines_dir)
    orders.write.parquet(orders_dir)
    run_order_items_stream(spark, str(landing), root, keep_totals=True)
    lines.filter(F.col("loaded_at") < cut).write.mode("append").parquet(lines_dir)
    stream = run_order_items_stream(spark, str(landing), root, keep_totals=True)
    assert_same_rows(stream.month_totals(), odd, streams.STREAM_MONTHLY_GROSS_REVENUE_SQL)


def test_stream_state_keeps_only_the_newest_versions(spark, odd, tmp_path):
    """Files landed again, and corrections of every line, leave the state as large as it was."""
    from pyspark.sql import functions as F
    from starloom.sources.raw import read_raw

    landing, root = tmp_path / "landing", str(tmp_path / "stream")
    orders, lines = read_raw(spark, odd, "raw_orders"), read_raw(spark, odd, "raw_lineitem")

    def land(new_lines):
        new_lines.write.mode("append").parquet(str(landing / "raw_lineitem.parquet"))
        orders.write.mode("append").parquet(str(landing / "raw_orders.parquet"))
        stream = run_order_items_stream(spark, str(landing), root)
        state = spark.read.format("statestore").load(stream.checkpoint)
        size = state.agg(F.count("*"), F.sum(F.length("value.groupState.versions"))).first()
        return stream, tuple(size), stream.read_log().count()

    first, size, logged = land(lines)
    again, repeated, logged_again = land(lines)
    assert repeated == size and logged_again == logged
    later = lines.withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 3650 DAYS"))
    corrected, grown, more = land(later)
    assert grown == size and more > logged
    assert_same_rows(corrected.current(), odd, streams.STREAM_ORDER_ITEMS_UPSERT_SQL)
