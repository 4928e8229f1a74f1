"""Stored orders, lines and facts are split by order, so that later steps leave them in place."""

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.functions.times import ntz
from starloom.jobs import loads, models, recurring, reviews
from starloom.jobs.context import StarModels
from starloom.jobs.models import to_publish
from starloom.operators.compare import changed_rows
from starloom.operators.quality import check_unique
from starloom.operators.snapshot import HistoryTable
from starloom.operators.storage import RunTable
from starloom.plans.intermediate import order_items_since
from starloom.sources.current import loaded_before
from starloom.sources.raw import RAW_SCHEMAS, read_raw
from tests.support import assert_rows_equal, assert_same_rows
from tests.test_plans import plan_text

# Rows of each raw table made up for these tests, and how the keys and times follow from the row number.
ROWS = {"raw_region": 1, "raw_nation": 2, "raw_customer": 4, "raw_supplier": 2, "raw_part": 3, "raw_partsupp": 6,
        "raw_orders": 12, "raw_lineitem": 36}
VALUES = {"n_regionkey": "0", "c_nationkey": "id % 2", "s_nationkey": "id % 2", "ps_partkey": "id % 3",
          "ps_suppkey": "id div 3", "o_custkey": "id % 4", "l_orderkey": "id % 12", "l_linenumber": "1 + id div 12",
          "l_partkey": "id % 4", "l_suppkey": "id % 2",
          "loaded_at": "TIMESTAMP_NTZ '2024-06-01 00:00:00' + make_dt_interval(CAST(id * 10 AS INT))"}
BY_TYPE = {"date": "date_add(DATE '2024-01-01', CAST(id AS INT))", "timestamp_ntz": "TIMESTAMP_NTZ '2024-01-01 10:00:00'"}


@pytest.fixture(scope="module")
def few_orders(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("few_orders")
    for table, rows in ROWS.items():
        columns = [F.expr(VALUES.get(f.name, BY_TYPE.get(f.dataType.simpleString(), "id"))).cast(f.dataType).alias(f.name)
                   for f in RAW_SCHEMAS[table].fields]
        pq.write_table(spark.range(rows).select(*columns).toArrow(), folder / f"{table}.parquet")
    return str(folder)


@pytest.fixture
def no_broadcast(spark):
    """Joins as on tables too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_stored_lines_stay_in_place_when_offers_are_added(spark, few_orders, no_broadcast):
    star = StarModels(spark, few_orders)
    star.__dict__["order_items"] = models.order_items(spark, few_orders)
    fact = to_publish(star, "fct_order_items", stored_lines=True)["df"]
    assert_same_rows(fact, few_orders, models.FCT_ORDER_ITEMS_SQL)
    shuffles = re.findall(r"hashpartitioning\((.*)", plan_text(fact))
    assert shuffles and not [s for s in shuffles if s.startswith("order_key")]


def test_loaded_lines_are_reduced_and_repaired_in_place(spark, few_orders, tmp_path, no_broadcast):
    root = str(tmp_path)
    assert "Exchange" not in plan_text(loads.load_order_items_incremental(spark, few_orders, root))
    assert loads.repair_missed_order_items(spark, few_orders, root).count() > 0
    assert_same_rows(loads.order_items_table(spark, root).read(), few_orders, models.ORDER_ITEMS_SQL)
    assert loads.repair_missed_order_items(spark, few_orders, root).isEmpty()


def test_facts_of_two_builds_meet_in_place(spark, few_orders, tmp_path, no_broadcast):
    old, new = [reviews.store_models(StarModels(spark, few_orders), ["order_items", "fct_order_items"], f"{tmp_path}/{build}")
                for build in ("old", "new")]
    changes = changed_rows(old.fct_order_items, new.fct_order_items, "order_item_key", "order_key")
    assert changes.isEmpty() and "Exchange" not in plan_text(changes)


def test_staged_orders_and_lines_meet_in_place(spark, few_orders, no_broadcast):
    star = StarModels(spark, few_orders)
    for name in ("stg_orders", "stg_line_items"):
        star.__dict__[name] = models.publish_model(spark, name, **to_publish(star, name))
    assert_same_rows(star.order_items, few_orders, models.ORDER_ITEMS_SQL)
    assert "Exchange" not in plan_text(star.order_items)


def test_scheduled_builds_deal_out_landed_rows_once(spark, few_orders, tmp_path, no_broadcast):
    tables = {"raw_orders": RunTable(spark, f"{tmp_path}/raw_orders", split_by="o_orderkey"),
              "raw_lineitem": RunTable(spark, f"{tmp_path}/raw_lineitem", split_by="l_orderkey")}
    for run, run_at in enumerate([dt.datetime(2024, 7, 11), dt.datetime(2024, 8, 20), dt.datetime(2024, 8, 20)], start=1):
        landed = {}
        for name, table in tables.items():
            raw = read_raw(spark, few_orders, name)
            landed[name] = recurring.land_new_rows(table, raw, run, run_at)
            assert assert_rows_equal(landed[name].select(*raw.columns).collect(), loaded_before(raw, ntz(run_at)).collect())
    assert all(table.runs() == [1, 2, 3] for table in tables.values())
    assert "Exchange" not in plan_text(order_items_since(*landed.values(), None, dealt=True))


def test_history_split_by_order_has_the_same_versions(spark, few_orders, tmp_path):
    orders = read_raw(spark, few_orders, "raw_orders")
    # Made-up later extract: a third of the orders moved to a later day, and another order is gone.
    later = orders.filter("o_orderkey <> 1").withColumn(
        "o_orderdate", F.expr("date_add(o_orderdate, IF(o_orderkey % 3 = 0, 40, 0))"))
    plain = HistoryTable(spark, f"{tmp_path}/plain")
    split = HistoryTable(spark, f"{tmp_path}/split", split_by="o_orderkey")
    for history in (plain, split):
        for month, extract in enumerate([orders, later, later], start=1):
            loads.snapshot_run(history, extract, dt.datetime(2025, month, 1))
        assert history.runs() == 3
    assert assert_rows_equal(split.read().select(*plain.read().columns).collect(), plain.read().collect()) == 16


def test_kept_lines_are_published_without_a_copy(spark, few_orders, tmp_path):
    loads.load_order_items_incremental(spark, few_orders, str(tmp_path))
    kept, name = loads.order_items_table(spark, str(tmp_path)), "star_schema.int_order_items"
    star = StarModels(spark, few_orders)
    for _ in range(2):
        published = kept.publish("star_schema", "int_order_items", f"{tmp_path}/star_schema")
        assert set(published.inputFiles()) == set(kept.rows().inputFiles())
        assert_rows_equal(spark.table(name).collect(), kept.read().collect())
        # A build that stores the model takes the name over.
        models.publish_model(spark, "int_order_items", **to_publish(star, "order_items"))
        assert_same_rows(spark.table(name), few_orders, models.ORDER_ITEMS_SQL)


def test_repeated_line_keys_are_counted_in_place(spark, few_orders, no_broadcast):
    star = StarModels(spark, few_orders)
    lines = models.publish_model(spark, "stg_line_items", **to_publish(star, "stg_line_items"))
    assert "Exchange" not in plan_text(check_unique(lines, "order_item_key", within="order_key"))
    twice = lines.union(lines.filter("order_key = 3"))
    assert_rows_equal(check_unique(twice, "order_item_key", within="order_key").collect(),
                      check_unique(twice, "order_item_key").collect())
