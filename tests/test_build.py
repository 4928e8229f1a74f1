"""The full build publishes every model with the row count its definition gives."""

import re
from decimal import Decimal

import pytest

from starloom.jobs import build, checks, models, reports
from starloom.jobs.context import StarModels
from starloom.jobs.models import publish_model
from starloom.operators.contracts import CONTRACTS
from tests.support import assert_same_rows


def test_build_counts_match_reference_sql(spark, odd):
    assert_same_rows(build.build_star_schema(spark, odd), odd, build.BUILD_STAR_SCHEMA_SQL)
    assert spark.table("int_part_suppliers").columns == spark.table("int_part_suppliers_v2").columns


def test_build_skips_what_reads_a_failed_model(spark, small):
    star = StarModels(spark, small)
    star.__dict__["stg_suppliers"] = star.stg_suppliers.unionByName(star.stg_suppliers.limit(1))
    result = {r.model_name: r for r in
              build.stop_build_on_failed_tests(spark, small, models=star).collect()}
    assert len(result) == 24 and result["stg_suppliers"].status == "failed"
    skipped = {"int_part_suppliers_v1", "int_part_suppliers_v2", "dim_suppliers", "fct_order_items",
               "fct_agg_customer_orders", "fct_agg_supplier_orders",
               "fct_agg_monthly_gross_revenue", "fct_agg_returned_orders_by_month"}
    assert {n for n, r in result.items() if r.status == "skipped"} == skipped
    assert all((r.row_count is None) == (r.status == "skipped") for r in result.values())
    tests = spark.newSession().table("star_schema.build_test_results")
    assert tests.filter("test_name = 'unique_stg_suppliers_supplier_key'").first().failures == 2


def test_overlong_text_is_stored_and_reported(spark, caplog):
    """A supplier made up for this test has an address beyond the declared width."""
    row = spark.createDataFrame(
        [(1, "Supplier", "x" * 41, "FRANCE", "EUROPE", "1", Decimal("1.00"))],
        CONTRACTS["dim_suppliers"].schema)
    stored = publish_model(spark, "overlong_suppliers", row, contract="dim_suppliers", check_widths=True)
    assert stored.count() == 1
    assert "overlong_suppliers.supplier_address: 1 values longer than 40 characters" in caplog.text


@pytest.mark.parametrize("data", ["small", "odd"])
def test_stored_facts_meet_by_order_without_a_shuffle(spark, request, data):
    location = request.getfixturevalue(data)
    models.fct_orders(spark, location)
    models.fct_order_items(spark, location)
    stored = StarModels(spark, location).use_stored(models.MODEL_SCHEMA, "fct_orders", "fct_order_items")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for job, sql in ((checks.reconcile_order_net_sales, checks.RECONCILE_ORDER_NET_SALES_SQL),
                         (reports.line_sales_by_order_priority, reports.LINE_SALES_BY_ORDER_PRIORITY_SQL)):
            result = job(spark, location, models=stored)
            assert_same_rows(result, location, sql)
            shuffles = re.findall(r"Exchange hashpartitioning\((.*)", result._jdf.queryExecution().toString())
            assert not [s for s in shuffles if "order_key" in s]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
