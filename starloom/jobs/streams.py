"""Streaming jobs over the raw folder; each runs its stream until all landed files are read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.context import warehouse_dir
from starloom.jobs.oracle import star_sql
from starloom.plans.revisions import ORDER_VALUE_COLUMNS
from starloom.sources.current import current_orders
from starloom.sources.raw import read_raw
from starloom.streaming.order_items import run_order_items_stream
from starloom.streaming.revisions import run_revision_stream


def _root(spark: SparkSession, job: str, root: str | None) -> str:
    return root or f"{warehouse_dir(spark)}/streams/{job}-{uuid.uuid4().hex[:12]}"


def stream_order_items_upsert(spark: SparkSession, location: str,
                              root: str | None = None) -> DataFrame:
    stream = run_order_items_stream(spark, location, _root(spark, "order_items", root))
    return stream.current()


def stream_monthly_gross_revenue(spark: SparkSession, location: str,
                                 root: str | None = None) -> DataFrame:
    stream = run_order_items_stream(spark, location, _root(spark, "monthly_revenue", root),
                                    keep_totals=True)
    totals = stream.month_totals()
    if totals is None:
        return spark.createDataFrame([], "order_month date, gross_revenue decimal(22,2), "
                                         "line_count bigint")
    return totals


def apply_order_revisions_stream(spark: SparkSession, location: str,
                                 root: str | None = None) -> DataFrame:
    start = current_orders(read_raw(spark, location, "raw_orders")).select(*ORDER_VALUE_COLUMNS)
    stream = run_revision_stream(spark, location, _root(spark, "order_revisions", root))
    return stream.orders(start)


STREAM_ORDER_ITEMS_UPSERT_SQL = star_sql("SELECT * FROM order_items")
STREAM_MONTHLY_GROSS_REVENUE_SQL = star_sql("""
SELECT date_trunc('month', order_date)::DATE AS order_month,
       sum(gross_item_sales_amount) AS gross_revenue, count(*) AS line_count
FROM order_items GROUP BY 1""")
_COLS = ", ".join(ORDER_VALUE_COLUMNS)
APPLY_ORDER_REVISIONS_STREAM_SQL = f"""
WITH cur AS (SELECT {_COLS} FROM raw_orders
             QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY loaded_at DESC) = 1),
     rev AS (SELECT * FROM (SELECT DISTINCT * FROM order_revisions)
             QUALIFY row_number() OVER (PARTITION BY o_orderkey
                                        ORDER BY changed_at DESC, revision_id DESC) = 1)
SELECT {', '.join(f'CASE WHEN rev.o_orderkey IS NOT NULL THEN rev.{c} ELSE cur.{c} END AS {c}'
                  for c in ORDER_VALUE_COLUMNS)},
       rev.changed_at AS last_changed_at
FROM cur FULL OUTER JOIN rev ON cur.o_orderkey = rev.o_orderkey
WHERE rev.o_orderkey IS NULL OR rev.op <> 'D'"""
