"""Data-test jobs against DuckDB queries, and the check operators on rows built here."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.jobs import checks
from starloom.operators import quality as q
from starloom.sources.footers import read_footers
from tests.support import assert_same_rows

CASES = ["check_unique_keys", "check_not_null_columns", "check_accepted_values",
         "check_foreign_keys", "check_non_negative", "check_supplier_order_cap",
         "reconcile_order_net_sales", "check_latest_return_rate", "check_source_freshness",
         "land_raw_sources", "gate_on_checks"]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("data", ["small", "odd"])
def test_check_matches_reference_sql(spark, request, data, name):
    location = request.getfixturevalue(data)
    df = getattr(checks, name)(spark, location)
    assert_same_rows(df, location, getattr(checks, f"{name.upper()}_SQL"))


def test_supplier_cap_fails_at_larger_scale(spark):
    import os
    location = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = checks.check_supplier_order_cap(spark, location).collect()
    assert rows and all(r.total_orders > 650 for r in rows)


def test_run_data_tests_reports_every_check(spark, small):
    result = checks.run_data_tests(spark, small).collect()
    assert len(result) == len(checks.declared_checks(spark, small))
    by_name = {r.test_name: r for r in result}
    assert by_name["source_unique_raw_region_r_regionkey"].status == "pass"
    assert all(r.status in ("pass", "warn", "fail") for r in result)
    assert all((r.failures == 0) == (r.status == "pass") for r in result)


def test_gate_raises_with_index(spark):
    # Counting queries made up for the test.
    ok = spark.range(1).selectExpr("0 AS n")
    bad = spark.range(1).selectExpr("3 AS n")
    q.block_on_checks([ok, ok])
    with pytest.raises(q.GateError) as err:
        q.block_on_checks([ok, bad, ok])
    assert err.value.index == 2 and err.value.value == 3


def test_failure_log_keeps_nulls_and_is_typed_when_empty(spark):
    # Failing rows made up for the test.
    rows = spark.createDataFrame([(1, None, Decimal("-1.50"))], "k bigint, s string, v decimal(12,2)")
    other = spark.createDataFrame([("x",)], "name string")
    run_at = dt.datetime(2025, 7, 1)
    central = q.centralize_failures(spark, {"a": rows, "b": other}, run_at).collect()
    assert [json.loads(r.test_failures_json) for r in central if r.test_name == "a"] == [
        {"k": 1, "s": None, "v": -1.5}]
    assert {r.model_name for r in central} == {"a", "b"}
    empty = q.centralize_failures(spark, {}, run_at)
    assert empty.count() == 0 and empty.columns == ["test_name", "model_name",
                                                    "test_failures_json", "_timestamp"]


def test_log_test_failures_appends_history(spark, small):
    out = checks.log_test_failures(spark, small)
    assert out.columns == ["test_name", "model_name", "test_failures_json", "_timestamp"]


def test_contract_violations_report_overlong_addresses(spark, odd):
    violations = checks.enforce_model_contracts(spark, odd).collect()
    assert violations and all(v.check == "width" for v in violations)


@pytest.mark.parametrize("data", ["small", "odd"])
def test_reconciliation_flags_exactly_orders_that_lost_lines(spark, request, data):
    """Orders whose net sales differ between the facts are those with a line lacking an offer."""
    from pyspark.sql import functions as F

    from starloom.jobs.context import StarModels
    location = request.getfixturevalue(data)
    m = StarModels(spark, location)
    mismatched = {r.order_key for r in checks.reconcile_order_net_sales(spark, location).collect()}
    dropped = m.order_items.join(m.fct_order_items.select("order_item_key"), "order_item_key",
                                 "left_anti")
    lost = {r.order_key for r in dropped.filter(F.col("net_item_sales_amount") != 0)
            .select("order_key").distinct().collect()}
    assert mismatched <= {r.order_key for r in dropped.select("order_key").distinct().collect()}
    assert lost <= mismatched


def test_raw_reader_refuses_mismatching_files(spark, small, tmp_path):
    """A landed file with a changed type or a missing column is refused (files made up here)."""
    from pyspark.sql import functions as F

    from starloom.sources.raw import SchemaMismatchError, read_raw
    region = read_raw(spark, small, "raw_region")
    folder = tmp_path / "landing"
    region.withColumn("r_regionkey", F.col("r_regionkey").cast("int")) \
        .write.parquet(str(folder / "raw_region.parquet"))
    with pytest.raises(SchemaMismatchError, match="r_regionkey"):
        read_raw(spark, str(folder), "raw_region")
    region.drop("r_comment").write.parquet(str(folder / "raw_nation.parquet"))
    with pytest.raises(SchemaMismatchError):
        read_raw(spark, str(folder), "raw_nation")


def test_landing_checks_every_file_and_needs_every_table(spark, small, tmp_path):
    """One file without a column is refused wherever it is listed (files made up here)."""
    from starloom.sources.raw import SchemaMismatchError, check_every_file, read_raw

    region = read_raw(spark, small, "raw_region").coalesce(1)
    folder = str(tmp_path / "raw_region.parquet")
    region.write.parquet(folder)
    check_every_file(spark, str(tmp_path), ["raw_region"])
    for _ in range(3):
        region.drop("r_comment").write.mode("append").parquet(folder)
        with pytest.raises(SchemaMismatchError, match="missing column r_comment"):
            check_every_file(spark, str(tmp_path), ["raw_region"])
    with pytest.raises(FileNotFoundError, match="is missing"):
        checks.land_raw_sources(spark, str(tmp_path / "nowhere"))


def test_source_key_failures_are_warnings(spark, small):
    severity = {c.name: c.severity for c in checks.declared_checks(spark, small)}
    assert severity["source_unique_raw_customer_c_custkey"] == "warn"
    assert severity["source_not_null_raw_nation_n_nationkey"] == "warn"
    assert severity["source_unique_raw_orders_o_orderkey"] == "error"


def test_conditions_on_one_table_take_one_pass(spark):
    """Checks with a condition share one aggregate and count what their filters would."""
    rows = spark.createDataFrame([(1, "a"), (None, "b"), (-3, None), (-4, "c")], "n int, code string")
    checks = [q.Check("filled", "t", lambda: rows, condition=F.col("n").isNull()),
              q.Check("positive", "t", lambda: rows, condition=F.col("n") < 0, severity="warn"),
              q.Check("known", "t", lambda: rows,
                            condition=q.not_accepted("code", ["a", "b", "c"])),
              q.Check("unique", "t", lambda: q.check_unique(rows, "n"), counted="n_records")]
    result = q.run_checks(spark, checks)
    assert {r.test_name: (r.failures, r.status) for r in result.collect()} == {
        "filled": (1, "fail"), "positive": (2, "warn"), "known": (0, "pass"), "unique": (0, "pass")}
    # One aggregate for the three conditions, two for the values seen more than once.
    assert result._jdf.queryExecution().analyzed().toString().count("Aggregate [") == 3


def test_newest_load_comes_from_footers_or_else_from_the_rows(spark, small, tmp_path):
    """Files written with and without column ranges, one of them empty, give the same answer."""
    from starloom.sources.raw import read_raw

    rows = read_raw(spark, small, "raw_orders")
    expected = rows.agg(F.max("loaded_at")).first()[0]
    for name, options in (("told", {}), ("untold", {"parquet.column.statistics.enabled": "false"})):
        target = str(tmp_path / name / "raw_orders.parquet")
        rows.repartition(3).write.options(**options).parquet(target)
        rows.limit(0).write.mode("append").parquet(target)
        assert checks.newest_loads(spark, str(tmp_path / name), ["raw_orders"]) == {"raw_orders": expected}


def test_footers_of_stores_that_tasks_cannot_open(spark):
    row = read_footers(spark, {"t": ["unknown://store/file.parquet"]}).first()
    assert row.schema is None and not row.complete


def test_data_tests_store_no_comments(spark, small, monkeypatch):
    stored, publish = [], checks.publish_table
    monkeypatch.setattr(checks, "publish_table", lambda df, path: (stored.append(df.columns), publish(df, path)))
    assert checks.run_data_tests(spark, small).count() > 50
    assert len(stored) == len(checks.SHARED_MODELS) and not [c for c in stored if "comment" in c]
