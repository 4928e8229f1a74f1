"""Jobs that look over a whole build: column profiles, and what changed since another build."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs import models as m
from starloom.jobs.build import MODEL_KEYS, STORED_MODELS
from starloom.jobs.context import StarModels, replace_named_table
from starloom.jobs.models import to_publish
from starloom.jobs.oracle import landed_before
from starloom.operators.compare import changed_rows, count_changes
from starloom.operators.contracts import CONTRACTS
from starloom.operators.profile import profile_columns
from starloom.operators.quality import union_all
from starloom.operators.storage import publish_table, replace_bucketed_table
from starloom.session import new_run_dir
from starloom.sources.current import loaded_before

PROFILED = ["dim_customers", "dim_suppliers", "dim_parts", "fct_orders", "fct_order_items"]
COMPARED = PROFILED + ["fct_agg_customer_orders", "fct_agg_supplier_orders",
                       "fct_agg_monthly_gross_revenue", "fct_agg_returned_orders_by_month"]
# Landing time before which the older of the two compared builds sees orders and lines.
OLD_BUILD_CUT = "2025-01-01 00:00:00"
SPLIT = ["order_items", "fct_orders", "fct_order_items"]
ATTRIBUTES = {name: attribute for name, attribute, _, _ in STORED_MODELS}


def store_models(models: StarModels, names: list[str], folder: str) -> StarModels:
    """Write the named models once, in this order, and let all others read them from there.

    Order lines and facts are split by order, so that they meet each other, and another build's, in place.
    """
    stored_lines = False
    for name in names:
        if name in SPLIT:
            models.__dict__[name] = replace_bucketed_table(
                **to_publish(models, name, stored_lines), schema="reviews",
                name=f"{name}_{zlib.crc32(folder.encode()):08x}", location=folder, bucket_by="order_key",
                sort_by=["order_date"])
            stored_lines |= name == "order_items"
        else:
            publish_table(getattr(models, name), f"{folder}/{name}")
            models.__dict__[name] = models.spark.read.parquet(f"{folder}/{name}")
    return models


def profile_star_schema(spark: SparkSession, location: str) -> DataFrame:
    """Nulls, distinct values and range of every column of the dimensions and facts."""
    models = store_models(StarModels(spark, location), ["order_items", *PROFILED], new_run_dir(spark, "profiles"))
    return union_all([profile_columns(getattr(models, name)).select(F.lit(name).alias("model_name"), "*")
                      for name in PROFILED])


def compare_models(old: StarModels, new: StarModels) -> DataFrame:
    """Rows added, removed and changed between two builds, per model and column.

    The differing rows of each model are kept in table ``build_changes.<model>``, old values beside new.
    """
    counts = []
    for name in COMPARED:
        before, after = getattr(old, ATTRIBUTES[name]), getattr(new, ATTRIBUTES[name])
        key = MODEL_KEYS[name]
        changes = replace_named_table(new.spark, "build_changes", name, changed_rows(
            before, after, key, "order_key" if name in SPLIT else None))
        counts.append(count_changes(changes, before, key).select(F.lit(name).alias("model_name"), "*"))
    return union_all(counts)


def compare_builds(spark: SparkSession, location: str) -> DataFrame:
    """Compare the build of what had landed by the end of 2024 with the build of everything."""
    folder, raw = new_run_dir(spark, "builds"), StarModels(spark, location)
    earlier = {t: loaded_before(raw.raw(t), OLD_BUILD_CUT) for t in ("raw_orders", "raw_lineitem")}
    return compare_models(store_models(StarModels(spark, location, raw=earlier), SPLIT, f"{folder}/old"),
                          store_models(raw, SPLIT, f"{folder}/new"))


# Columns of the models without a declared contract, for the reference SQL.
_COLUMNS = {name: CONTRACTS[name].names for name in PROFILED if name in CONTRACTS} | {
    "dim_parts": ["part_key", "manufacturer", "name", "brand", "type", "size", "container", "retail_price"],
    "fct_agg_customer_orders": ["customer_key", "customer_name", "nation", "region", "market_segment",
                                "total_orders", "total_order_items", "total_gross_sales", "total_net_sales",
                                "total_returns", "avg_order_item_value"],
    "fct_agg_supplier_orders": ["supplier_key", "supplier_name", "nation", "region", "total_orders",
                                "total_order_items", "total_gross_sales", "total_net_sales",
                                "total_supplier_cost", "gross_margin"],
    "fct_agg_monthly_gross_revenue": ["order_month", "gross_revenue"],
    "fct_agg_returned_orders_by_month": ["order_month", "returned_orders", "return_rate", "row_count"],
}
_MODEL_SQL = {name: getattr(m, f"{ATTRIBUTES[name].upper()}_SQL") for name in COMPARED}
_DOUBLES = ("avg_order_item_value", "return_rate")


def _profile_sql(name: str) -> str:
    stats = ", ".join(
        f"{{column_name: '{c}', row_count: count(*), null_count: count(*) - count({c}), "
        f"distinct_count: count(DISTINCT {c}), is_unique: count(DISTINCT {c}) = count(*), "
        f"min_value: CAST(min({c}) AS VARCHAR), max_value: CAST(max({c}) AS VARCHAR)}}" for c in _COLUMNS[name])
    return f"SELECT '{name}' AS model_name, unnest([{stats}], max_depth := 2) FROM ({_MODEL_SQL[name]})"


def _compare_sql(name: str) -> str:
    key, sql = MODEL_KEYS[name], _MODEL_SQL[name]
    both = f"o.{key} IS NOT NULL AND n.{key} IS NOT NULL"
    stats = []
    for c in _COLUMNS[name]:
        if c != key:
            same = f"o.{c} IS NOT DISTINCT FROM n.{c}"
            if c in _DOUBLES:
                same = f"({same} OR coalesce(abs(o.{c} - n.{c}) <= 1e-9 * greatest(abs(o.{c}), abs(n.{c})), false))"
            stats.append(f"{{column_name: '{c}', added_rows: count(*) FILTER (o.{key} IS NULL), "
                         f"removed_rows: count(*) FILTER (n.{key} IS NULL), "
                         f"equal_rows: count(*) FILTER ({both} AND {same}), "
                         f"changed_rows: count(*) FILTER ({both} AND NOT {same})}}")
    return (f"SELECT '{name}' AS model_name, unnest([{', '.join(stats)}], max_depth := 2) "
            f"FROM ({landed_before(sql, OLD_BUILD_CUT)}) o FULL JOIN ({sql}) n ON o.{key} = n.{key}")


PROFILE_STAR_SCHEMA_SQL = " UNION ALL ".join(_profile_sql(name) for name in PROFILED)
COMPARE_BUILDS_SQL = " UNION ALL ".join(_compare_sql(name) for name in COMPARED)
