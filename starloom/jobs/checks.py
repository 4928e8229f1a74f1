"""Data-test jobs over the raw sources and the star schema."""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.times import ntz
from starloom.jobs.context import StarModels, replace_named_table, warehouse_dir
from starloom.jobs.oracle import star_sql
from starloom.operators import quality as q
from starloom.operators.contracts import all_violations
from starloom.operators.landings import daily_measures, judge_loads
from starloom.operators.storage import RunTable, path_exists, publish_table
from starloom.session import new_run_dir
from starloom.sources.footers import read_footers
from starloom.sources.raw import RAW_SCHEMAS, SOURCE_TABLES, check_every_file, raw_files, read_raw, table_path

log = logging.getLogger(__name__)

# Declared source keys tested for uniqueness: (table, column).
UNIQUE_SOURCE_KEYS = [("raw_region", "r_regionkey"), ("raw_nation", "n_nationkey"),
                      ("raw_customer", "c_custkey"), ("raw_supplier", "s_suppkey"),
                      ("raw_part", "p_partkey"), ("raw_orders", "o_orderkey")]
# Declared source columns tested for nulls, by table.
NOT_NULL_SOURCE_COLUMNS = {
    "raw_orders": ["o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate"],
    "raw_lineitem": ["l_orderkey", "l_linenumber", "l_returnflag", "l_linestatus"],
    "raw_customer": ["c_custkey", "c_nationkey"],
    "raw_supplier": ["s_suppkey", "s_nationkey"],
    "raw_part": ["p_partkey"],
    "raw_partsupp": ["ps_partkey", "ps_suppkey"],
}
# Keys of the lookup tables, tested for nulls in the full run only.
NOT_NULL_LOOKUP_KEYS = {"raw_region": ["r_regionkey"], "raw_nation": ["n_nationkey"]}
# Failures on these source keys are warnings; the models built on them have tests of their own.
WARNING_KEYS = {("raw_region", "r_regionkey"), ("raw_nation", "n_nationkey"),
                ("raw_customer", "c_custkey"), ("raw_supplier", "s_suppkey"),
                ("raw_part", "p_partkey")}
# Accepted code lists: (table, column, values).
ACCEPTED_SOURCE_VALUES = [("raw_lineitem", "l_returnflag", ["R", "A"]),
                          ("raw_lineitem", "l_linestatus", ["O", "F"]),
                          ("raw_orders", "o_orderstatus", ["O", "F", "P"])]
# Foreign keys: (child table, child column, parent table, parent column).
SOURCE_RELATIONSHIPS = [
    ("raw_nation", "n_regionkey", "raw_region", "r_regionkey"),
    ("raw_supplier", "s_nationkey", "raw_nation", "n_nationkey"),
    ("raw_partsupp", "ps_partkey", "raw_part", "p_partkey"),
    ("raw_partsupp", "ps_suppkey", "raw_supplier", "s_suppkey"),
    ("raw_orders", "o_custkey", "raw_customer", "c_custkey"),
    ("raw_lineitem", "l_orderkey", "raw_orders", "o_orderkey"),
    ("raw_lineitem", "l_partkey", "raw_part", "p_partkey"),
    ("raw_lineitem", "l_suppkey", "raw_supplier", "s_suppkey"),
]
# Freshness thresholds in days per source: (warn after, error after).
FRESHNESS_DAYS = {"orders": (180, 60), "lineitem": (180, 60), "customer": (180, None)}
DEFAULT_FRESHNESS_DAYS = (180, 360)
FRESHNESS_AS_OF = dt.datetime(2026, 1, 1)
# Region names a customer's region may take (a warning otherwise).
CUSTOMER_REGIONS = ["AFRICA", "MIDDLE EAST", "ASIA", "EUROPE", "AMERICA"]
# Upper bound on a supplier's distinct orders.
SUPPLIER_ORDER_CAP = 650
# Return rate above which the newest month alerts.
RETURN_RATE_THRESHOLD = 0.5
# Columns whose mean and share of nulls are watched as rows land.
WATCHED_VALUES = {"raw_supplier": ["s_acctbal"], "raw_part": ["p_retailprice", "p_size"],
                  "raw_partsupp": ["ps_availqty", "ps_supplycost"], "raw_orders": ["o_totalprice"],
                  "raw_lineitem": ["l_quantity", "l_extendedprice", "l_discount"]}
# Time stamped on centrally logged failures.
FAILURE_LOG_RUN_AT = dt.datetime(2025, 7, 1)


def _stack(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_unique_keys(spark: SparkSession, location: str) -> DataFrame:
    return _stack([q.check_unique(read_raw(spark, location, t), c).select(
        F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
        F.col("unique_field").cast("bigint").alias("unique_field"), "n_records")
        for t, c in UNIQUE_SOURCE_KEYS])


def check_not_null_columns(spark: SparkSession, location: str) -> DataFrame:
    return _stack([q.null_counts(read_raw(spark, location, t), cols).select(
        F.lit(t).alias("table_name"), "column_name", "failures")
        for t, cols in NOT_NULL_SOURCE_COLUMNS.items()])


def check_accepted_values(spark: SparkSession, location: str) -> DataFrame:
    return _stack([q.check_accepted_values(read_raw(spark, location, t), c, v).select(
        F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value_field", "n_records")
        for t, c, v in ACCEPTED_SOURCE_VALUES])


def check_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    return _stack([q.check_relationships(read_raw(spark, location, ct), cc,
                                         read_raw(spark, location, pt), pc).select(
        F.lit(ct).alias("child_table"), F.lit(cc).alias("child_column"),
        F.col("value").cast("bigint").alias("value"), "n_records")
        for ct, cc, pt, pc in SOURCE_RELATIONSHIPS])


def non_negative_failures(models: StarModels) -> DataFrame:
    orders = q.check_non_negative(models.stg_orders, "total_price").select(
        F.lit("stg_orders").alias("model_name"), F.col("order_key").alias("record_key"),
        F.col("total_price").alias("value"))
    suppliers = q.check_non_negative(models.stg_suppliers, "account_balance").select(
        F.lit("stg_suppliers").alias("model_name"), F.col("supplier_key").alias("record_key"),
        F.col("account_balance").alias("value"))
    return orders.unionByName(suppliers)


def check_non_negative(spark: SparkSession, location: str) -> DataFrame:
    return non_negative_failures(StarModels(spark, location))


def supplier_order_cap_failures(models: StarModels) -> DataFrame:
    return q.check_between(models.agg_supplier_orders, "total_orders", 0, SUPPLIER_ORDER_CAP) \
        .select("supplier_key", "supplier_name", "total_orders")


def check_supplier_order_cap(spark: SparkSession, location: str) -> DataFrame:
    """Suppliers above the order cap; an error-severity test whose failures are stored."""
    failures = q.store_failures(supplier_order_cap_failures(StarModels(spark, location)),
                                "check_supplier_order_cap", f"{warehouse_dir(spark)}/test_failures")
    found = failures.count()
    if found:
        log.error("test check_supplier_order_cap: error with %d failures", found)
    return failures


def reconciliation_failures(models: StarModels) -> DataFrame:
    return q.check_aggregates_match(
        models.fct_orders, models.fct_order_items, "order_key",
        F.sum("net_item_sales_amount"), F.sum("net_item_sales_amount"),
        "orders_net", "items_net", "decimal(28,3)")


def reconcile_order_net_sales(spark: SparkSession, location: str,
                              models: StarModels | None = None) -> DataFrame:
    return reconciliation_failures(models or StarModels(spark, location))


def check_latest_return_rate(spark: SparkSession, location: str) -> DataFrame:
    monthly = StarModels(spark, location).agg_returned_orders_by_month
    return q.check_latest_above(monthly, "order_month", "return_rate", RETURN_RATE_THRESHOLD)


def newest_loads(spark: SparkSession, location: str, tables: list[str]) -> dict[str, dt.datetime | None]:
    """The greatest ``loaded_at`` of each table, from the ranges in its files' footers.

    Only a table with a file whose footer doesn't tell is scanned.
    """
    footers = read_footers(spark, {table: raw_files(spark, location, table) for table in tables})
    told = {r.table: r for r in footers.groupBy("table").agg(
        F.max("newest").alias("newest"), F.every("complete").alias("complete")).collect()}
    newest = {}
    for table in tables:
        if table in told and told[table].complete:
            text = told[table].newest
            newest[table] = text and dt.datetime.fromisoformat(text)
        else:
            newest[table] = read_raw(spark, location, table).agg(F.max("loaded_at")).first()[0]
    return newest


def check_source_freshness(spark: SparkSession, location: str,
                           as_of: dt.datetime = FRESHNESS_AS_OF) -> DataFrame:
    dated = [t for t in SOURCE_TABLES.values() if "loaded_at" in RAW_SCHEMAS[t].fieldNames()]
    newest_by_table = newest_loads(spark, location, dated)
    frames = []
    for source, table in SOURCE_TABLES.items():
        warn, error = FRESHNESS_DAYS.get(source, DEFAULT_FRESHNESS_DAYS)
        value = newest_by_table.get(table) if table in dated else as_of
        newest = spark.range(1).select((F.lit(None).cast("timestamp_ntz") if value is None else ntz(value))
                                       .alias("max_loaded_at"))
        frames.append(newest.select(F.lit(source).alias("source_name"), "max_loaded_at",
                                    q.freshness_status(F.col("max_loaded_at"), as_of, warn, error)
                                    .alias("status")))
    return _stack(frames)


def detect_unusual_loads(spark: SparkSession, location: str) -> DataFrame:
    """Each day's loads per source, scored against the loads before; unusual ones are marked.

    Meant to run before models are built: filter on ``is_unusual`` and the day that just landed.
    """
    landed = _stack([daily_measures(read_raw(spark, location, t), "loaded_at", values)
                    .select(F.lit(t).alias("table_name"), "*") for t, values in WATCHED_VALUES.items()])
    return judge_loads(landed, ["table_name"])


def source_key_severity(table: str, column: str) -> str:
    return "warn" if (table, column) in WARNING_KEYS else "error"


def declared_checks(spark: SparkSession, location: str,
                    models: StarModels | None = None, split_lines: bool = False) -> list[q.Check]:
    """Every declared data test of the sources and models (of ``models`` when given).

    With ``split_lines`` staged order lines and the line fact are split by order, from which their key is made.
    """
    m = models or StarModels(spark, location)
    raw = m.raw
    checks = []
    for t, c in UNIQUE_SOURCE_KEYS:
        checks.append(q.Check(f"source_unique_{t}_{c}", t,
                              lambda t=t, c=c: q.check_unique(raw(t), c), column=c,
                              severity=source_key_severity(t, c), counted="n_records"))
    for t, cols in (NOT_NULL_SOURCE_COLUMNS | NOT_NULL_LOOKUP_KEYS).items():
        for c in cols:
            checks.append(q.Check(f"source_not_null_{t}_{c}", t,
                                  lambda t=t: raw(t), condition=F.col(c).isNull(),
                                  severity=source_key_severity(t, c), column=c))
    for t, c, v in ACCEPTED_SOURCE_VALUES:
        severity = "warn" if c == "l_returnflag" else "error"
        checks.append(q.Check(f"source_accepted_values_{t}_{c}", t,
                              lambda t=t: raw(t), condition=q.not_accepted(c, v),
                              severity=severity, column=c))
    for ct, cc, pt, pc in SOURCE_RELATIONSHIPS:
        checks.append(q.Check(f"source_relationships_{ct}_{cc}", ct,
                              lambda ct=ct, cc=cc, pt=pt, pc=pc:
                              q.check_relationships(raw(ct), cc, raw(pt), pc),
                              column=cc, counted="n_records"))
    model_keys = [("stg_regions", "region_key"), ("stg_nations", "nation_key"),
                  ("stg_customers", "customer_key"), ("stg_suppliers", "supplier_key"),
                  ("stg_parts", "part_key"), ("stg_part_suppliers", "part_supplier_key"),
                  ("stg_orders", "order_key"), ("stg_line_items", "order_item_key"),
                  ("part_suppliers_v2", "part_supplier_key"), ("customer_flags", "customer_key"),
                  ("dim_customers", "customer_key"), ("dim_suppliers", "supplier_key"),
                  ("fct_orders", "order_key"), ("fct_order_items", "order_item_key"),
                  ("agg_customer_orders", "customer_key"), ("agg_supplier_orders", "supplier_key"),
                  ("agg_monthly_gross_revenue", "order_month"),
                  ("agg_returned_orders_by_month", "order_month")]
    for model, key in model_keys:
        within = "order_key" if split_lines and key == "order_item_key" else None
        checks.append(q.Check(f"unique_{model}_{key}", model,
                              lambda model=model, key=key, within=within:
                              q.check_unique(getattr(m, model), key, within),
                              column=key, counted="n_records"))
        checks.append(q.Check(f"not_null_{model}_{key}", model,
                              lambda model=model: getattr(m, model),
                              condition=F.col(key).isNull(), column=key))
    checks += [
        q.Check("unique_customer_tiers_customer_key", "customer_tiers",
                lambda: q.check_unique(m.customer_tiers, "customer_key"),
                column="customer_key", counted="n_records"),
        q.Check("accepted_values_stg_line_items_return_flag", "stg_line_items",
                lambda: m.stg_line_items, severity="warn", column="return_flag",
                condition=q.not_accepted("return_flag", ["returned", "accepted"])),
        q.Check("accepted_values_stg_line_items_status_code", "stg_line_items",
                lambda: m.stg_line_items, column="status_code",
                condition=q.not_accepted("status_code", ["returned", "billed", "shipped"])),
        q.Check("greater_than_or_equal_to_zero_stg_orders_total_price", "stg_orders",
                lambda: m.stg_orders, condition=F.col("total_price") < 0,
                column="total_price", store=True),
        q.Check("greater_than_or_equal_to_zero_stg_suppliers_account_balance", "stg_suppliers",
                lambda: m.stg_suppliers, condition=F.col("account_balance") < 0,
                severity="warn", column="account_balance", store=True),
        q.Check("relationships_fct_orders_customer_key", "fct_orders",
                lambda: q.check_relationships(m.fct_orders, "customer_key", m.dim_customers,
                                              "customer_key"),
                column="customer_key", counted="n_records"),
        q.Check("not_null_fct_order_items_nation_key", "fct_order_items",
                lambda: m.fct_order_items, condition=F.col("nation_key").isNull(),
                column="nation_key"),
        q.Check("accepted_values_dim_customers_region", "dim_customers",
                lambda: m.dim_customers, condition=q.not_accepted("region", CUSTOMER_REGIONS),
                severity="warn", column="region"),
        q.Check("accepted_range_fct_agg_supplier_orders_total_orders", "agg_supplier_orders",
                lambda: supplier_order_cap_failures(m), column="total_orders", store=True),
        q.Check("accepted_range_fct_agg_customer_orders_total_orders", "agg_customer_orders",
                lambda: m.agg_customer_orders, condition=F.col("total_orders") < 0,
                column="total_orders"),
        q.Check("accepted_range_fct_agg_monthly_gross_revenue_gross_revenue",
                "agg_monthly_gross_revenue",
                lambda: m.agg_monthly_gross_revenue, condition=F.col("gross_revenue") < 0,
                column="gross_revenue"),
        q.Check("accepted_range_fct_agg_returned_orders_by_month_returned_orders",
                "agg_returned_orders_by_month",
                lambda: m.agg_returned_orders_by_month, condition=F.col("returned_orders") < 0,
                column="returned_orders"),
        q.Check("equal_net_sales_fct_order_items_fct_orders", "fct_order_items",
                lambda: reconciliation_failures(m), column="net_item_sales_amount"),
        q.Check("agg_returned_orders_by_month_threshold", "agg_returned_orders_by_month",
                lambda: q.check_latest_above(m.agg_returned_orders_by_month, "order_month",
                                             "return_rate", RETURN_RATE_THRESHOLD)),
    ]
    return checks


# Models that several tests or other models read, in build order.
SHARED_MODELS = ["stg_orders", "stg_line_items", "order_items", "customer_value",
                 "fct_order_items", "fct_orders"]


def run_data_tests(spark: SparkSession, location: str) -> DataFrame:
    """One row per declared data test: failure count, severity and status.

    Models that many tests read are computed once and written to the shared folder. The tests'
    counts are then one union of aggregates, in which the null, range and value tests of a table
    take one pass together.
    """
    models, folder = StarModels(spark, location), new_run_dir(spark, "data_tests")
    for name in SHARED_MODELS:
        # No test or model reads the comments, which take much of the space.
        publish_table(getattr(models, name).drop("comment"), f"{folder}/{name}")
        setattr(models, name, spark.read.parquet(f"{folder}/{name}"))
    return q.run_checks(spark, declared_checks(spark, location, models))


GATE_SCHEMA = "failed_index int, failed_value bigint"


def gate_queries(spark: SparkSession, location: str) -> list[DataFrame]:
    """The counting queries the gate runs, in order."""

    def raw(t):
        return read_raw(spark, location, t)

    return [raw("raw_partsupp").filter(F.col("ps_availqty") < 0).select(F.count(F.lit(1))),
            raw("raw_lineitem").filter(F.col("l_quantity") < 0).select(F.count(F.lit(1))),
            raw("raw_supplier").filter(F.col("s_acctbal") < 0).select(F.count(F.lit(1))),
            raw("raw_orders").filter(F.col("o_custkey").isNull()).select(F.count(F.lit(1)))]


def gate_on_checks(spark: SparkSession, location: str) -> DataFrame:
    """Run the gate; report where it stopped (the build would be stopped by the raised error)."""
    try:
        q.block_on_checks(gate_queries(spark, location))
        row = (None, None)
    except q.GateError as stop:
        row = (stop.index, int(stop.value))
    return spark.createDataFrame([row], GATE_SCHEMA)


def log_failures(models: StarModels, run_at: dt.datetime, history: RunTable | None,
                 run: int | None = None) -> DataFrame:
    """Replace the central table of stored failing rows; append it to the history, if there is one.

    A history run that is repeated replaces its own rows.
    """
    stored = {"check_supplier_order_cap": supplier_order_cap_failures(models),
              "check_non_negative": non_negative_failures(models)}
    central = q.centralize_failures(models.spark, stored, run_at)
    result = replace_named_table(models.spark, "test_failures", "central", central)
    if history:
        history.write(q.with_history_key(result), run)
    return result


def log_test_failures(spark: SparkSession, location: str, target: str = "dev") -> DataFrame:
    """Collect stored failing rows into the central table and append it to the history."""
    history = None if target == "default" else RunTable(spark, f"{warehouse_dir(spark)}/test_failure_history")
    return log_failures(StarModels(spark, location), FAILURE_LOG_RUN_AT, history)


def enforce_model_contracts(spark: SparkSession, location: str) -> DataFrame:
    """Every violation of the five contracted models: structure problems and overlong text."""
    m = StarModels(spark, location)
    return all_violations({
        "int_part_suppliers_v1": m.part_suppliers_v1, "int_part_suppliers_v2": m.part_suppliers_v2,
        "dim_customers": m.dim_customers, "dim_suppliers": m.dim_suppliers, "fct_orders": m.fct_orders,
        "fct_order_items": m.fct_order_items})


def land_raw_sources(spark: SparkSession, location: str) -> DataFrame:
    """Read every raw file with its declared schema (refusing mismatches), land it as a
    source table, and report rows read, distinct rows and rows with a null first column."""
    frames = []
    for name in RAW_SCHEMAS:
        if not path_exists(spark, table_path(location, name)):
            raise FileNotFoundError(f"raw table {name} is missing in {location}")
    check_every_file(spark, location)
    for name, schema in RAW_SCHEMAS.items():
        landed = replace_named_table(spark, "sources", name, read_raw(spark, location, name))
        first = schema.fieldNames()[0]
        per_row = landed.groupBy(*schema.fieldNames()).agg(F.count(F.lit(1)).alias("copies"))
        frames.append(per_row.agg(
            F.sum("copies").cast("bigint").alias("rows_read"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.coalesce(F.sum(F.when(F.col(first).isNull(), F.col("copies"))), F.lit(0))
            .cast("bigint").alias("null_first_column"))
            .select(F.lit(name).alias("table_name"), "*"))
    return _stack(frames)


CHECK_UNIQUE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS BIGINT) AS unique_field, "
    f"count(*) AS n_records FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in UNIQUE_SOURCE_KEYS)
CHECK_NOT_NULL_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) "
    f"AS failures FROM {t}" for t, cols in NOT_NULL_SOURCE_COLUMNS.items() for c in cols)
CHECK_ACCEPTED_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value_field, count(*) AS n_records "
    f"FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(x) for x in v)}) GROUP BY {c}"
    for t, c, v in ACCEPTED_SOURCE_VALUES)
CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{ct}' AS child_table, '{cc}' AS child_column, CAST({cc} AS BIGINT) AS value, "
    f"count(*) AS n_records FROM {ct} WHERE {cc} IS NOT NULL AND {cc} NOT IN "
    f"(SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL) GROUP BY {cc}"
    for ct, cc, pt, pc in SOURCE_RELATIONSHIPS)
CHECK_NON_NEGATIVE_SQL = star_sql("""
SELECT 'stg_orders' AS model_name, order_key AS record_key, total_price AS value
FROM stg_orders WHERE total_price < 0
UNION ALL
SELECT 'stg_suppliers', supplier_key, account_balance FROM stg_suppliers WHERE account_balance < 0""")
CHECK_SUPPLIER_ORDER_CAP_SQL = star_sql("""
SELECT s.supplier_key, s.supplier_name, count(DISTINCT f.order_key) AS total_orders
FROM fct_order_items f JOIN dim_suppliers s ON f.supplier_key = s.supplier_key
GROUP BY 1, 2 HAVING count(DISTINCT f.order_key) > 650 OR count(DISTINCT f.order_key) < 0""")
RECONCILE_ORDER_NET_SALES_SQL = star_sql("""
, a AS (SELECT order_key, CAST(sum(net_item_sales_amount) AS DECIMAL(28,3)) AS orders_net
        FROM fct_orders GROUP BY 1),
  b AS (SELECT order_key, CAST(sum(net_item_sales_amount) AS DECIMAL(28,3)) AS items_net
        FROM fct_order_items GROUP BY 1)
SELECT coalesce(a.order_key, b.order_key) AS order_key, a.orders_net, b.items_net
FROM a FULL OUTER JOIN b ON a.order_key = b.order_key
WHERE a.orders_net IS DISTINCT FROM b.items_net""")
CHECK_LATEST_RETURN_RATE_SQL = star_sql("""
, m AS (SELECT date_trunc('month', order_date)::DATE AS order_month,
               CAST(count(*) FILTER (WHERE is_return) AS DOUBLE) / count(*) AS return_rate
        FROM fct_order_items GROUP BY 1)
SELECT order_month, return_rate FROM m
WHERE order_month = (SELECT max(order_month) FROM m) AND return_rate > 0.5""")


def _freshness_sql(source: str, table: str, warn: int, error: int | None) -> str:
    as_of = "TIMESTAMP '2026-01-01 00:00:00'"
    newest = as_of if source == "customer" else "max(loaded_at)"
    relation = "(SELECT 1)" if source == "customer" else table
    error_case = (f"WHEN {newest} < {as_of} - INTERVAL {error} DAY THEN 'error' "
                  if error else "")
    return (f"SELECT '{source}' AS source_name, {newest} AS max_loaded_at, CASE {error_case}"
            f"WHEN {newest} < {as_of} - INTERVAL {warn} DAY THEN 'warn' ELSE 'pass' END AS status "
            f"FROM {relation}")


CHECK_SOURCE_FRESHNESS_SQL = " UNION ALL ".join(
    _freshness_sql(s, t, *FRESHNESS_DAYS.get(s, DEFAULT_FRESHNESS_DAYS))
    for s, t in SOURCE_TABLES.items())
LAND_RAW_SOURCES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t} WHERE {s.fieldNames()[0]} IS NULL) AS null_first_column"
    for t, s in RAW_SCHEMAS.items())
GATE_ON_CHECKS_SQL = """
WITH c AS (
  SELECT 1 AS i, (SELECT count(*) FROM raw_partsupp WHERE ps_availqty < 0) AS n UNION ALL
  SELECT 2, (SELECT count(*) FROM raw_lineitem WHERE l_quantity < 0) UNION ALL
  SELECT 3, (SELECT count(*) FROM raw_supplier WHERE s_acctbal < 0) UNION ALL
  SELECT 4, (SELECT count(*) FROM raw_orders WHERE o_custkey IS NULL))
SELECT CAST((SELECT min(i) FROM c WHERE n <> 0) AS INTEGER) AS failed_index,
       (SELECT n FROM c WHERE i = (SELECT min(i) FROM c WHERE n <> 0)) AS failed_value"""
