"""The full build: staging views, stored intermediate and mart tables, and their tests.

Models are built in dependency order. Each stored model is read back from its table by the
models after it, which cuts the lineage and means no model is computed twice. Contracted
models are checked before they are written, facts and dimensions are stored sorted by their
declared columns, and each model's declared data tests run (as one Spark job) once it is
published; their results are kept in the ``test_results`` table.
"""

from __future__ import annotations

import logging
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.checks import declared_checks, reconciliation_failures
from starloom.jobs.context import StarModels, replace_named_table, warehouse_dir
from starloom.jobs.oracle import star_sql
from starloom.jobs.models import LINE_ORDER, MODEL_SCHEMA, publish_model, to_publish
from starloom.operators.quality import (
    RESULT_SCHEMA, Check, check_non_negative, check_not_null, check_relationships, check_unique,
    run_checks, union_all,
)
from starloom.operators.storage import RunTable, publish_view

log = logging.getLogger(__name__)

STAGING_VIEWS = ["stg_regions", "stg_nations", "stg_customers", "stg_suppliers", "stg_parts",
                 "stg_part_suppliers", "stg_orders", "stg_line_items"]

# Stored models in build order: (published name, model attribute, sort columns, contract).
STORED_MODELS = [
    ("int_customer_flags", "customer_flags", None, None),
    ("int_customer_tier", "customer_tiers", None, None),
    ("int_order_items", "order_items", LINE_ORDER, None),
    ("int_part_suppliers_v1", "part_suppliers_v1", None, "int_part_suppliers_v1"),
    ("int_part_suppliers_v2", "part_suppliers_v2", None, "int_part_suppliers_v2"),
    ("dim_customers", "dim_customers", ["customer_key"], "dim_customers"),
    ("dim_suppliers", "dim_suppliers", ["supplier_key"], "dim_suppliers"),
    ("dim_parts", "dim_parts", ["part_key"], None),
    ("fct_orders", "fct_orders", ["order_date", "order_key"], "fct_orders"),
    ("fct_order_items", "fct_order_items", ["order_date", "order_item_key"], "fct_order_items"),
    ("time_spine_hourly", "time_spine_hourly", ["date_hour"], None),
    ("time_spine_daily", "time_spine_daily", ["date_day"], None),
    ("fct_agg_customer_orders", "agg_customer_orders", None, None),
    ("fct_agg_supplier_orders", "agg_supplier_orders", None, None),
    ("fct_agg_monthly_gross_revenue", "agg_monthly_gross_revenue", None, None),
    ("fct_agg_returned_orders_by_month", "agg_returned_orders_by_month", None, None),
]


def build_star_schema(spark: SparkSession, location: str, run_tests: bool = True,
                      models: StarModels | None = None, kept: dict[str, RunTable] | None = None) -> DataFrame:
    """Build and publish every model; return (model_name, row_count) per published model.

    Given ``models`` read their stored tables afterwards. Models that are ``kept`` in a table across
    builds are published from there, not stored once more.
    """
    models = models or StarModels(spark, location)
    checks = declared_checks(spark, location, models, split_lines=True) if run_tests else []
    counts, results = [], []

    def test(attribute: str) -> None:
        mine = [c for c in checks if c.model == attribute]
        if mine:
            outcome = run_checks(spark, mine).collect()
            results.extend(outcome)
            for row in outcome:
                if row.status != "pass":
                    log.warning("test %s: %s with %d failures", row.test_name, row.status,
                                row.failures)

    for name in STAGING_VIEWS:
        publish_view(getattr(models, name), name)
        counts.append((name, getattr(models, name)))
        test(name)
    for name, attribute, sort_by, contract in STORED_MODELS:
        if kept and name in kept:
            stored = kept[name].publish(MODEL_SCHEMA, name, f"{warehouse_dir(spark)}/{MODEL_SCHEMA}")
            publish_view(stored, name)
        else:
            stored = publish_model(spark, name, **to_publish(models, attribute, stored_lines=True), sort_by=sort_by,
                                   contract=contract, check_widths=contract is not None)
        models.__dict__[attribute] = stored
        counts.append((name, stored))
        test(attribute)
    publish_view(models.part_suppliers_v2, "int_part_suppliers")
    if results:
        replace_named_table(spark, MODEL_SCHEMA, "test_results", spark.createDataFrame(results))
    rows = [df.select(F.lit(name).alias("model_name"), F.count(F.lit(1)).alias("row_count"))
            for name, df in counts]
    return union_all(rows)


# Key of each model, tested to be unique and never null; the spines have no test.
MODEL_KEYS = {
    "stg_regions": "region_key", "stg_nations": "nation_key", "stg_customers": "customer_key",
    "stg_suppliers": "supplier_key", "stg_parts": "part_key",
    "stg_part_suppliers": "part_supplier_key", "stg_orders": "order_key",
    "stg_line_items": "order_item_key", "int_customer_flags": "customer_key",
    "int_customer_tier": "customer_key", "int_order_items": "order_item_key",
    "int_part_suppliers_v1": "part_supplier_key", "int_part_suppliers_v2": "part_supplier_key",
    "dim_customers": "customer_key", "dim_suppliers": "supplier_key", "dim_parts": "part_key",
    "fct_order_items": "order_item_key", "fct_orders": "order_key",
    "fct_agg_customer_orders": "customer_key", "fct_agg_supplier_orders": "supplier_key",
    "fct_agg_monthly_gross_revenue": "order_month",
    "fct_agg_returned_orders_by_month": "order_month",
}
# The models that each model reads.
MODEL_READS = {
    "int_customer_flags": ["stg_customers", "stg_orders"],
    "int_customer_tier": ["stg_customers", "stg_orders"],
    "int_order_items": ["stg_orders", "stg_line_items"],
    "int_part_suppliers_v1": ["stg_parts", "stg_suppliers", "stg_part_suppliers"],
    "int_part_suppliers_v2": ["stg_parts", "stg_suppliers", "stg_part_suppliers"],
    "dim_customers": ["stg_customers", "stg_nations", "stg_regions", "int_customer_flags",
                      "int_customer_tier"],
    "dim_suppliers": ["stg_suppliers", "stg_nations", "stg_regions"],
    "dim_parts": ["stg_parts"],
    "fct_order_items": ["int_order_items", "int_part_suppliers_v2"],
    "fct_orders": ["stg_orders", "int_order_items"],
    "time_spine_daily": ["time_spine_hourly"],
    "fct_agg_customer_orders": ["fct_order_items", "dim_customers"],
    "fct_agg_supplier_orders": ["fct_order_items", "dim_suppliers"],
    "fct_agg_monthly_gross_revenue": ["fct_order_items"],
    "fct_agg_returned_orders_by_month": ["fct_order_items"],
}


class FailedTestsError(RuntimeError):
    """Error-level tests failed during a build."""


def blocking_checks(models: StarModels, name: str, stored: DataFrame) -> list[Check]:
    """The tests of a built model that hold back the models reading it."""
    checks = []
    if key := MODEL_KEYS.get(name):
        checks = [Check(f"unique_{name}_{key}", name, lambda: check_unique(stored, key),
                        column=key, counted="n_records"),
                  Check(f"not_null_{name}_{key}", name, lambda: check_not_null(stored, key), column=key)]
    for model, column in (("stg_orders", "total_price"),
                          ("fct_agg_monthly_gross_revenue", "gross_revenue")):
        if name == model:
            checks.append(Check(f"non_negative_{name}_{column}", name,
                                lambda column=column: check_non_negative(stored, column), column=column))
    if name == "fct_orders":
        checks.append(Check("relationships_fct_orders_customer_key", name, lambda: check_relationships(
            stored, "customer_key", models.dim_customers, "customer_key"),
            column="customer_key", counted="n_records"))
    if name == "fct_order_items":
        checks.append(Check("equal_net_sales_fct_order_items_fct_orders", name,
                            lambda: reconciliation_failures(models), column="net_item_sales_amount"))
    return checks


def stop_build_on_failed_tests(spark: SparkSession, location: str, raise_on_failure: bool = False,
                               models: StarModels | None = None) -> DataFrame:
    """Build and test model by model, skipping every model that reads a failed or skipped one.

    Returns (model_name, status, row_count). Skipped models keep their stored tables. Test results
    are kept in table ``star_schema.build_test_results``; with ``raise_on_failure`` the build ends
    with an error that names the failed tests.
    """
    models = models or StarModels(spark, location)
    rows, status, results = [], {}, []
    for name, attribute, sort_by, contract in [(v, v, None, None) for v in STAGING_VIEWS] + STORED_MODELS:
        if any(status[read] != "passed" for read in MODEL_READS.get(name, [])):
            status[name] = "skipped"
            rows.append((name, "skipped", None))
            continue
        stored = publish_model(spark, name, **to_publish(models, attribute, stored_lines=True), sort_by=sort_by,
                               contract=contract)
        models.__dict__[attribute] = stored
        outcome = run_checks(spark, blocking_checks(models, name, stored)).collect()
        results.extend(outcome)
        status[name] = "failed" if any(r.failures for r in outcome) else "passed"
        rows.append((name, status[name], stored.count()))
    replace_named_table(spark, MODEL_SCHEMA, "build_test_results",
                        spark.createDataFrame(results, RESULT_SCHEMA))
    failed = [f"{r.test_name} ({r.failures} violations)" for r in results if r.failures]
    for test in failed:
        log.warning("failed test: %s", test)
    if failed and raise_on_failure:
        raise FailedTestsError(", ".join(failed))
    return spark.createDataFrame(rows, "model_name string, status string, row_count bigint")


_COUNTED = [("stg_regions", "stg_regions"), ("stg_nations", "stg_nations"),
            ("stg_customers", "stg_customers"), ("stg_suppliers", "stg_suppliers"),
            ("stg_parts", "stg_parts"), ("stg_part_suppliers", "stg_part_suppliers"),
            ("stg_orders", "stg_orders"), ("stg_line_items", "stg_line_items"),
            ("int_customer_flags", "customer_flags"), ("int_customer_tier", "customer_tiers"),
            ("int_order_items", "order_items"), ("int_part_suppliers_v1", "part_suppliers_v1"),
            ("int_part_suppliers_v2", "part_suppliers_v2"), ("dim_customers", "dim_customers"),
            ("dim_suppliers", "dim_suppliers"), ("dim_parts", "stg_parts"),
            ("fct_order_items", "fct_order_items"), ("fct_orders", "fct_orders")]
BUILD_STAR_SCHEMA_SQL = star_sql(" UNION ALL ".join(
    [f"SELECT '{name}' AS model_name, count(*) AS row_count FROM {cte}" for name, cte in _COUNTED]
    + ["SELECT 'time_spine_hourly', count(*) FROM range(TIMESTAMP '2020-07-01', "
       "TIMESTAMP '2025-07-31', INTERVAL 1 HOUR)",
       "SELECT 'time_spine_daily', count(*) FROM range(TIMESTAMP '2020-07-01', "
       "TIMESTAMP '2025-07-31', INTERVAL 1 DAY)",
       "SELECT 'fct_agg_customer_orders', count(*) FROM (SELECT DISTINCT f.customer_key "
       "FROM fct_order_items f JOIN dim_customers c ON f.customer_key = c.customer_key)",
       "SELECT 'fct_agg_supplier_orders', count(*) FROM (SELECT DISTINCT f.supplier_key "
       "FROM fct_order_items f JOIN dim_suppliers s ON f.supplier_key = s.supplier_key)",
       "SELECT 'fct_agg_monthly_gross_revenue', count(DISTINCT date_trunc('month', order_date)) "
       "FROM fct_order_items",
       "SELECT 'fct_agg_returned_orders_by_month', count(DISTINCT date_trunc('month', order_date)) "
       "FROM fct_order_items"]))
