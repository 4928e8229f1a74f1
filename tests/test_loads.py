"""Incremental loads, snapshots, replays and backfills against brute-force versions.

The brute-force versions recompute each run's input with DuckDB and apply the load rules in
plain Python, one key at a time.
"""

import datetime as dt

import pytest

from starloom.jobs import aggregates, loads, models
from starloom.jobs.context import StarModels
from starloom.operators.loads import SchemaChangeError, insert_new_rows
from tests.support import assert_rows_equal, assert_same_rows, duckdb_rows

ORDER_COLUMNS = ["o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate",
                 "o_ordertime", "o_orderpriority", "o_clerk", "o_shippriority", "o_comment"]


def order_items_rows(location, cut=None):
    where = None
    if cut is not None:
        where = {t: f"loaded_at < TIMESTAMP '{cut}'" for t in ("raw_orders", "raw_lineitem")}
    return duckdb_rows(location, models.ORDER_ITEMS_SQL, where)


def upsert(state, source_rows, columns):
    """The incremental rule in plain Python: rows at or after the cursor replace keys."""
    key, date = columns.index("order_item_key"), columns.index("order_date")
    if state is None:
        return {r[key]: r for r in source_rows}
    cursor = max(r[date] for r in state.values())
    new = dict(state)
    for r in source_rows:
        if r[date] >= cursor:
            new[r[key]] = r
    return new


@pytest.mark.parametrize("data", ["small", "odd"])
def test_incremental_upsert_two_runs(spark, request, data, tmp_path):
    location = request.getfixturevalue(data)
    columns, first = order_items_rows(location, "2025-01-01 00:00:00")
    _, second = order_items_rows(location)
    expected = upsert(upsert(None, first, columns), second, columns)
    root = str(tmp_path / "target")
    result = loads.load_order_items_incremental(spark, location, root=root)
    assert result.columns == columns
    assert_rows_equal(result.collect(), list(expected.values()))
    # A rerun of the second run leaves the same state, also for a session that asks by name.
    from starloom.sources.raw import read_raw
    table = loads.order_items_table(spark, root)
    loads.upsert_order_items(table, read_raw(spark, location, "raw_orders"),
                             read_raw(spark, location, "raw_lineitem"))
    assert table.runs() == [1, 2, 3]
    stored = spark.newSession().sql(f"SELECT * FROM {table.name}")
    assert_rows_equal(stored.select(*columns).collect(), list(expected.values()))


@pytest.mark.parametrize("data", ["small", "odd"])
def test_backfill_by_month(spark, request, data, tmp_path):
    location = request.getfixturevalue(data)
    _, newest = duckdb_rows(location, "SELECT max(loaded_at) FROM (SELECT loaded_at FROM raw_orders "
                                      "UNION ALL SELECT loaded_at FROM raw_lineitem)")
    last = newest[0][0].date()
    state, columns, month, states = None, None, dt.date(2020, 1, 1), {}
    while month <= last:
        nxt = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        columns, rows = order_items_rows(location, f"{nxt} 00:00:00")
        if state is not None:
            state = upsert(state, rows, columns)
        elif rows:
            state = {r[0]: r for r in rows}
        states[month] = dict(state or {})
        month = nxt
    root = str(tmp_path / "backfill")
    # Stopped after the first block of months, then taken up again.
    loads.backfill_order_items_by_month(spark, location, root=root, stop_after=1)
    table = loads.backfill_table(spark, root)
    assert table.runs() == [1]
    assert_rows_equal(table.read().drop("load_month").collect(), list(states[dt.date(2021, 12, 1)].values()))
    first_block = sorted((tmp_path / "backfill").rglob("run=1/*.parquet"))
    result = loads.backfill_order_items_by_month(spark, location, root=root)
    assert_rows_equal(result.collect(), list((state or {}).values()))
    assert sorted((tmp_path / "backfill").rglob("run=1/*.parquet")) == first_block
    # The stored deltas also give the target after an intermediate month.
    from starloom.plans.backfill import target_after
    middle = dt.date(2023, 6, 1)
    after = target_after(table.rows(), middle)
    assert_rows_equal(after.collect(), list(states[middle].values()))


def test_insert_only_keeps_first_values(spark):
    # Offer rows made up for the test.
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, cost int")
    second = spark.createDataFrame([("a", 9), ("c", 3)], "k string, cost int")
    added = insert_new_rows(first, second, "k").collect()
    assert [tuple(r) for r in added] == [("c", 3)]
    with pytest.raises(SchemaChangeError):
        insert_new_rows(first, second.withColumnRenamed("cost", "price"), "k")


def test_schema_change_leaves_target_as_version_one(spark, small, tmp_path):
    result = loads.reject_schema_change(spark, small, root=str(tmp_path / "t"))
    assert_same_rows(result, small, models.PART_SUPPLIERS_V1_SQL)


def scd2(history, extract, run_at):
    """Type-2 merge in plain Python over dicts keyed by order key."""
    closed = [v for v in history if v["valid_to"] is not None]
    current = {v["o_orderkey"]: v for v in history if v["valid_to"] is None}
    last_close = {}
    for v in closed:
        k = v["o_orderkey"]
        last_close[k] = max(last_close.get(k, v["valid_to"]), v["valid_to"])
    out = list(closed)
    for k, v in current.items():
        row = extract.get(k)
        if row is None:
            out.append({**v, "valid_to": run_at})
        elif (row["updated_at"] is not None and v["updated_at"] is not None
              and row["updated_at"] > v["updated_at"]):
            out.append({**v, "valid_to": row["updated_at"]})
            out.append({**row, "valid_from": row["updated_at"], "valid_to": None})
        else:
            out.append(v)
    for k, row in extract.items():
        if k not in current:
            candidates = [t for t in (row["updated_at"], last_close.get(k)) if t is not None]
            start = max(candidates) if candidates else None
            out.append({**row, "valid_from": start, "valid_to": None})
    return out


def extract_at(location, before=None):
    """Current orders with the latest revision before a time applied, by DuckDB."""
    cond = f"WHERE changed_at < TIMESTAMP '{before}'" if before else "WHERE FALSE"
    cols = ", ".join(ORDER_COLUMNS)
    sql = f"""
    WITH cur AS (SELECT {cols} FROM raw_orders
                 QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY loaded_at DESC) = 1),
         rev AS (SELECT * FROM (SELECT DISTINCT * FROM order_revisions) {cond}
                 QUALIFY row_number() OVER (PARTITION BY o_orderkey
                                            ORDER BY changed_at DESC, revision_id DESC) = 1)
    SELECT {', '.join(f'CASE WHEN rev.o_orderkey IS NOT NULL THEN rev.{c} ELSE cur.{c} END' for c in ORDER_COLUMNS)}
    FROM cur FULL OUTER JOIN rev ON cur.o_orderkey = rev.o_orderkey
    WHERE rev.o_orderkey IS NULL OR rev.op <> 'D'"""
    _, rows = duckdb_rows(location, sql)
    out = {}
    for r in rows:
        d = dict(zip(ORDER_COLUMNS, r))
        d["updated_at"] = (dt.datetime.combine(d["o_orderdate"], dt.time())
                           if d["o_orderdate"] is not None else None)
        out[d["o_orderkey"]] = d
    return out


def history_rows(history):
    keys = ORDER_COLUMNS + ["updated_at", "valid_from", "valid_to"]
    return [tuple(v[k] for k in keys) for v in history]


@pytest.mark.parametrize("data", ["small", "odd"])
def test_snapshot_two_runs(spark, request, data, tmp_path):
    location = request.getfixturevalue(data)
    first = [{**r, "valid_from": r["updated_at"], "valid_to": None}
             for r in extract_at(location).values()]
    expected = scd2(first, extract_at(location, "2100-01-01"), dt.datetime(2025, 7, 9))
    result = loads.snapshot_orders_history(spark, location, root=str(tmp_path / "h"))
    keys = ORDER_COLUMNS + ["updated_at", "valid_from", "valid_to"]
    assert_rows_equal(result.select(*keys).collect(), history_rows(expected))
    assert result.filter("valid_to IS NULL").groupBy("o_orderkey").count() \
        .filter("count > 1").count() == 0
    assert result.select("scd_id").distinct().count() == result.count()


@pytest.mark.parametrize("data", ["small", "odd"])
def test_replay_daily_snapshots(spark, request, data, tmp_path):
    location = request.getfixturevalue(data)
    history = [{**r, "valid_from": r["updated_at"], "valid_to": None}
               for r in extract_at(location).values()]
    for day in range(2, 10):
        run_at = dt.datetime(2025, 7, day)
        history = scd2(history, extract_at(location, run_at.isoformat(sep=" ")), run_at)
    result = loads.replay_order_snapshots(spark, location, root=str(tmp_path / "r"))
    keys = ORDER_COLUMNS + ["updated_at", "valid_from", "valid_to"]
    assert_rows_equal(result.select(*keys).collect(), history_rows(history))


def test_history_two_batches_and_restart(spark, tmp_path):
    """a, b, c on Jan 1; then a moved to Jan 5, b with a new status only, c gone, d new.

    The order rows are made up for the test.
    """
    from pyspark.sql import functions as F

    from starloom.operators.snapshot import HistoryTable

    schema = "k bigint, status string, d date"
    first = spark.createDataFrame([(1, "O", dt.date(2025, 1, 1)), (2, "O", dt.date(2025, 1, 1)),
                                   (3, "O", dt.date(2025, 1, 1))], schema)
    second = spark.createDataFrame([(1, "O", dt.date(2025, 1, 5)), (2, "F", dt.date(2025, 1, 1)),
                                    (4, "O", dt.date(2025, 1, 3))], schema)
    when = F.col("d").cast("timestamp_ntz")
    history = HistoryTable(spark, str(tmp_path / "h"))
    history.merge(first, "k", when, dt.datetime(2025, 1, 1))
    # A run that stops while it writes leaves the history as it was.
    broken = second.withColumn("status", F.when(F.col("k") == 4, F.raise_error(F.lit("stop"))).otherwise("O"))
    with pytest.raises(Exception, match="stop"):
        history.merge(broken, "k", when, dt.datetime(2025, 1, 9))
    assert history.read().count() == 3 and history.runs() == 1
    history.merge(second, "k", when, dt.datetime(2025, 1, 9))
    rows = {(r.k, r.valid_from.day, r.valid_to.day if r.valid_to else None, r.status)
            for r in history.read().collect()}
    assert rows == {(1, 1, 5, "O"), (1, 5, None, "O"), (2, 1, None, "O"), (3, 1, 9, "O"),
                    (4, 3, None, "O")}
    # Merging the same extract again changes nothing.
    history.merge(second, "k", when, dt.datetime(2025, 1, 9))
    assert {(r.k, r.valid_from.day, r.valid_to.day if r.valid_to else None, r.status)
            for r in history.read().collect()} == rows


def test_history_survives_a_stop_and_a_newer_extract(spark, tmp_path):
    """A key deleted between a stopped run and its rerun stays in the history (made-up rows)."""
    from pyspark.sql import functions as F

    from starloom.operators.snapshot import HistoryTable

    rows = lambda *keys: spark.createDataFrame([(k, dt.date(2025, 1, 1)) for k in keys], "k int, d date")
    when = F.col("d").cast("timestamp_ntz")
    history = HistoryTable(spark, str(tmp_path / "h"))
    history.merge(rows(1, 2, 3), "k", when, dt.datetime(2025, 1, 1))
    failing = rows(1, 2).withColumn("d", F.when(F.col("k") == 2, F.raise_error(F.lit("stop"))).otherwise(F.col("d")))
    with pytest.raises(Exception, match="stop"):
        history.merge(failing, "k", when, dt.datetime(2025, 1, 2))
    history.merge(rows(1), "k", when, dt.datetime(2025, 1, 3))
    assert sorted((r.k, r.valid_to is None) for r in history.read().collect()) \
        == [(1, True), (2, False), (3, False)]


def test_run_numbers_have_no_limit(spark, tmp_path):
    from starloom.operators.storage import RunTable

    table = RunTable(spark, str(tmp_path / "a"))
    table.write(spark.range(1), 999_999)
    assert table.write(spark.range(5)) == 1_000_000
    assert table.read().count() == 6


def test_one_busy_day_spreads_over_files(spark, tmp_path):
    """Sorting by date and key lets the rows of a single date fill several files."""
    from pyspark.sql import functions as F

    from starloom.operators.storage import publish_table

    busy = spark.range(20_000).select(F.lit(dt.date(2025, 1, 1)).alias("order_date"), "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        publish_table(busy, str(tmp_path / "t"), ["order_date", "id"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list((tmp_path / "t").glob("part-*.parquet"))) > 3


def test_state_is_the_newest_row_per_key(spark, tmp_path):
    """Runs add up, a repeated run replaces itself, and a new catalog finds them; made-up rows."""
    from starloom.operators.storage import RunTable

    path, schema = str(tmp_path / "k"), "k string, v int"
    table = RunTable(spark, path, "k")
    assert table.read() is None and table.runs() == []
    table.write(spark.createDataFrame([("a", 1), ("b", 1)], schema), 1)
    for _ in range(2):
        table.write(spark.createDataFrame([("a", 2), ("c", None)], schema), 2)
    assert table.rows().count() == 4
    table.write(spark.createDataFrame([], schema), 3)
    expected = [("a", 2), ("b", 1), ("c", None)]
    assert sorted(map(tuple, table.read().collect())) == expected
    # As in an application whose catalog does not know the table yet.
    spark.sql(f"DROP VIEW {table.name}")
    spark.sql(f"DROP TABLE {table.stored}")
    again = RunTable(spark, path, "k")
    assert again.runs() == [1, 2, 3] and sorted(map(tuple, again.read().collect())) == expected


def test_repair_mends_the_incremental_table(spark, odd, tmp_path):
    root = str(tmp_path / "lines")
    before = {r.order_item_key: r for r in
              loads.load_order_items_incremental(spark, odd, root).collect()}
    correct = {r.order_item_key: r for r in StarModels(spark, odd).order_items.collect()}
    found = {r.order_item_key: r.drift for r in
             loads.repair_missed_order_items(spark, odd, root).collect()}
    assert found == {k: "stale" if k in before else "missing"
                     for k, r in correct.items() if before.get(k) != r}
    assert found
    assert loads.repair_missed_order_items(spark, odd, root).isEmpty()


@pytest.mark.parametrize("data", ["small", "odd"])
def test_order_fact_follows_the_change_feed(spark, request, data, tmp_path):
    location, root = request.getfixturevalue(data), str(tmp_path / "fact")
    for _ in range(2):
        fact = loads.refresh_order_fact_from_changes(spark, location, root)
        assert_same_rows(fact, location, loads.REFRESH_ORDER_FACT_FROM_CHANGES_SQL)


@pytest.mark.parametrize("data", ["small", "odd"])
def test_aggregates_follow_the_change_feed(spark, request, data, tmp_path):
    """Equal to a full build over the revised orders, also when the feed is applied again."""
    location, root = request.getfixturevalue(data), str(tmp_path / "sums")
    for _ in range(2):
        rows = aggregates.refresh_aggregates_from_changes(spark, location, root)
        assert_same_rows(rows, location, aggregates.REFRESH_AGGREGATES_FROM_CHANGES_SQL)


def test_version_at_a_time(spark):
    """Ties, closed versions and unknown keys against a plain lookup; rows made up for the test."""
    from pyspark.sql import functions as F

    from starloom.operators.snapshot import at_time

    day = lambda n: dt.datetime(2025, 1, n)
    history = [(1, "a", day(2), day(5)), (1, "b", day(5), day(9)), (2, "c", day(3), None), (3, "d", day(4), day(4))]
    rows = [(k, day(n).date()) for k in (1, 2, 3, 4, None) for n in range(1, 11)]
    found = at_time(spark.createDataFrame(rows, "k int, d date"), "k", F.col("d"), spark.createDataFrame(
        history, "key int, v string, valid_from timestamp_ntz, valid_to timestamp_ntz"), "key", {"v": "value"})
    expected = []
    for k, d in rows:
        at = dt.datetime.combine(d, dt.time())
        hit = [(v, a, b is not None) for key, v, a, b in history if key == k and a <= at and (b is None or b > at)]
        expected.append((k, d, *(hit[0] if hit else (None, None, None))))
    assert_rows_equal(found.select("k", "d", "value", "version_from", "superseded").collect(), expected)


@pytest.mark.parametrize("data", ["small", "odd"])
def test_order_terms_at_shipment(spark, request, data, tmp_path):
    location, root = request.getfixturevalue(data), str(tmp_path / "h")
    found = {r.order_item_key: r for r in loads.order_terms_at_shipment(spark, location, root).collect()}
    versions = {}
    for v in loads.snapshot_orders_history(spark, location, root).collect():
        versions.setdefault(v.o_orderkey, []).append(v)
    lines = StarModels(spark, location).stg_line_items.collect()
    assert len(found) == len(lines)
    for line in lines:
        at = dt.datetime.combine(line.ship_date, dt.time())
        valid = [v for v in versions.get(line.order_key, []) if v.valid_from <= at
                 and (v.valid_to is None or v.valid_to > at)]
        v = valid[0] if valid else None
        assert tuple(found[line.order_item_key][3:]) == (
            (v.o_custkey, v.o_orderstatus, v.o_orderpriority, v.valid_from, v.valid_to is not None) if v
            else (None,) * 5)


def test_snapshots_deal_out_stored_versions_by_the_source_key_only(spark, tmp_path, monkeypatch):
    from starloom.operators.snapshot import HistoryTable, midnight

    orders = spark.sql("SELECT id AS k, DATE'2025-01-01' AS day, 'a' AS state FROM range(5)")
    history = HistoryTable(spark, str(tmp_path / "versions"))
    history.merge(orders, "k", midnight("day"), dt.datetime(2025, 2, 1))
    monkeypatch.setattr(history.table, "write", lambda changes: changes)
    later = orders.selectExpr("k", "IF(k < 2, DATE'2025-02-02', day) AS day", "'b' AS state")
    changes = history.merge(later, "k", midnight("day"), dt.datetime(2025, 3, 1))
    assert "hashpartitioning(scd_id" not in changes._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.k, r.state) for r in changes.collect()) == [(0, "a"), (0, "b"), (1, "a"), (1, "b")]
