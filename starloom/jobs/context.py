"""The models of the star schema over one set of raw tables, built lazily and shared.

A job asks for the models it needs; each is planned once per ``StarModels`` object, so a job
that needs several facts plans their common inputs once and Spark can reuse the shuffles.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.storage import replace_bucketed_table, replace_table
from starloom.plans import intermediate as inter
from starloom.plans import marts, staging
from starloom.session import shared_dir
from starloom.sources.raw import read_raw

# Clock of the published spine and spine-based metrics.
SPINE_AS_OF = dt.date(2025, 7, 1)


def warehouse_dir(spark: SparkSession) -> str:
    """Where published tables go: ``spark.starloom.warehouse`` if set, else a folder for this
    application under the shared checkpoint folder."""
    configured = spark.conf.get("spark.starloom.warehouse", None)
    if configured:
        return configured.rstrip("/")
    return f"{shared_dir(spark).rstrip('/')}/starloom/warehouse-{spark.sparkContext.applicationId}"


def replace_named_table(spark: SparkSession, schema: str, name: str, df: DataFrame,
                        sort_by: list[str] | None = None, bucket_by: str | None = None,
                        complete: Callable[[DataFrame], DataFrame] | None = None,
                        dealt: bool = False) -> DataFrame:
    """Replace the catalog table ``schema.name``, kept in the warehouse folder, and return it.

    ``complete`` adds the columns that follow from others, after the rows of a bucketed table were
    dealt out; rows that are ``dealt`` out already stay where they are.
    """
    location = f"{warehouse_dir(spark)}/{schema}"
    if bucket_by:
        return replace_bucketed_table(df, schema, name, location, bucket_by, sort_by or [bucket_by], complete=complete,
                                      dealt=dealt)
    return replace_table(complete(df) if complete else df, schema, name, location, sort_by)


class StarModels:
    """Staging, intermediate and mart models over raw tables read from ``location``
    (or given directly as DataFrames)."""

    def __init__(self, spark: SparkSession, location: str | None = None,
                 raw: dict[str, DataFrame] | None = None, check_schema: bool = True,
                 as_of: dt.date = SPINE_AS_OF):
        self.spark, self.location, self.check_schema = spark, location, check_schema
        self.as_of = as_of
        self._raw = dict(raw or {})

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            if self.location is None:
                raise KeyError(f"no raw table {name}")
            self._raw[name] = read_raw(self.spark, self.location, name, self.check_schema)
        return self._raw[name]

    def use_stored(self, schema: str, *names: str) -> StarModels:
        """Read the named models from their stored tables instead of deriving them."""
        for name in names:
            self.__dict__[name] = self.spark.table(f"{schema}.{name}")
        return self

    # Staging.
    @cached_property
    def stg_regions(self) -> DataFrame:
        return staging.stg_regions(self.raw("raw_region"))

    @cached_property
    def stg_nations(self) -> DataFrame:
        return staging.stg_nations(self.raw("raw_nation"))

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw("raw_customer"))

    @cached_property
    def stg_suppliers(self) -> DataFrame:
        return staging.stg_suppliers(self.raw("raw_supplier"))

    @cached_property
    def stg_parts(self) -> DataFrame:
        return staging.stg_parts(self.raw("raw_part"))

    @cached_property
    def stg_part_suppliers(self) -> DataFrame:
        return staging.stg_part_suppliers(self.raw("raw_partsupp"))

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw("raw_orders"))

    @cached_property
    def stg_line_items(self) -> DataFrame:
        return staging.stg_line_items(self.raw("raw_lineitem"))

    # Intermediate.
    @cached_property
    def order_items(self) -> DataFrame:
        return inter.order_items(self.stg_orders, self.stg_line_items)

    @cached_property
    def customer_value(self) -> DataFrame:
        return inter.customer_order_value(self.stg_customers, self.stg_orders)

    @cached_property
    def customer_flags(self) -> DataFrame:
        return inter.customer_flags_from_value(self.customer_value)

    @cached_property
    def customer_tiers(self) -> DataFrame:
        return inter.customer_tiers_from_value(self.customer_value)

    @cached_property
    def part_suppliers_v1(self) -> DataFrame:
        return inter.part_suppliers_v1(self.stg_parts, self.stg_suppliers, self.stg_part_suppliers)

    @cached_property
    def part_suppliers_v2(self) -> DataFrame:
        return inter.second_version(self.part_suppliers_v1)

    # Marts.
    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(self.stg_customers, self.stg_nations, self.stg_regions,
                                   self.customer_value)

    @cached_property
    def dim_suppliers(self) -> DataFrame:
        return marts.dim_suppliers(self.stg_suppliers, self.stg_nations, self.stg_regions)

    @cached_property
    def dim_parts(self) -> DataFrame:
        return marts.dim_parts(self.stg_parts)

    @cached_property
    def offered_lines(self) -> DataFrame:
        return marts.offered_lines(self.order_items, self.part_suppliers_v2)

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return marts.price_offered_lines(self.offered_lines)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return marts.fct_orders(self.stg_orders, self.order_items)

    @cached_property
    def time_spine_hourly(self) -> DataFrame:
        return marts.time_spine_hourly(self.spark, self.as_of)

    @cached_property
    def time_spine_daily(self) -> DataFrame:
        return marts.time_spine_daily(self.time_spine_hourly)

    @cached_property
    def daily_spine(self) -> DataFrame:
        return marts.daily_spine(self.spark, self.as_of)

    @cached_property
    def agg_customer_orders(self) -> DataFrame:
        return marts.agg_customer_orders(self.fct_order_items, self.dim_customers)

    @cached_property
    def agg_supplier_orders(self) -> DataFrame:
        return marts.agg_supplier_orders(self.fct_order_items, self.dim_suppliers)

    @cached_property
    def agg_monthly_gross_revenue(self) -> DataFrame:
        return marts.agg_monthly_gross_revenue(self.fct_order_items)

    @cached_property
    def agg_returned_orders_by_month(self) -> DataFrame:
        return marts.agg_returned_orders_by_month(self.fct_order_items)
