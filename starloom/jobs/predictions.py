"""Prediction jobs: coming months' revenue and returns of recent order lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.context import SPINE_AS_OF, StarModels
from starloom.plans import predictions
from starloom.plans.intermediate import order_items

# Lines ordered before this day train the return model; later ones are scored.
SCORED_SINCE = dt.date(2025, 1, 1)


def monthly_region_revenue(models: StarModels) -> DataFrame:
    """Gross revenue per customer region and order month, summed per customer before the lookup."""
    per_customer = models.fct_orders.groupBy(
        "customer_key", F.trunc("order_date", "month").alias("month")).agg(
        F.sum("gross_item_sales_amount").alias("revenue"))
    regions = models.dim_customers.select("customer_key", F.col("region").alias("customer_region"))
    return (per_customer.join(regions, "customer_key", "left").groupBy("customer_region", "month")
            .agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue")))


def forecast_monthly_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Six months of revenue per customer region after the newest complete order month."""
    models = StarModels(spark, location)
    newest = models.raw("raw_orders").agg(F.max("o_orderdate")).first()[0] or SPINE_AS_OF
    complete = (newest + dt.timedelta(days=1)).replace(day=1) - dt.timedelta(days=1)
    return predictions.forecast_revenue(monthly_region_revenue(models), complete.replace(day=1),
                                        "customer_region")


def predict_line_returns(spark: SparkSession, location: str) -> DataFrame:
    models = StarModels(spark, location)
    lines = order_items(models.stg_orders, models.stg_line_items, line_extra=("return_flag",))
    return predictions.predict_returns(lines, SCORED_SINCE)
