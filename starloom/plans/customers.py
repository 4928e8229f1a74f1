"""Customer behaviour over time: gaps between orders and retention by first-order month.

Orders are reduced to one row per customer and day (or month) first, so the windows per customer
sort no more rows than the calendar has, however many orders one customer places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.drill import null_safe_join


def customer_order_gaps(fct_orders: DataFrame, dim_customers: DataFrame,
                        within_days: int = 90) -> DataFrame:
    """Days between each customer's consecutive orders, and the share of customers per region
    who order again within ``within_days`` of their first order.

    Orders of one day are 0 days apart. A customer with one order has null gaps and counts as not
    having ordered again; customers without a region form a group of their own.
    """
    days = (fct_orders.filter(F.col("customer_key").isNotNull())
            .groupBy("customer_key", "order_date").agg(F.count(F.lit(1)).alias("_n")))
    by_day = Window.partitionBy("customer_key").orderBy("order_date")
    same_day = F.when(F.col("_n") > 1, 0)
    steps = (days.withColumn("_gap", F.datediff("order_date", F.lag("order_date").over(by_day)))
             .withColumn("_nth", F.row_number().over(by_day)))
    again = (((F.col("_nth") == 1) & (F.col("_n") > 1))
             | ((F.col("_nth") == 2) & (F.col("_gap") <= within_days)))
    span = F.datediff(F.max("order_date"), F.min("order_date"))
    gaps = steps.groupBy("customer_key").agg(
        F.sum("_n").cast("bigint").alias("order_count"),
        F.try_divide(span.cast("double"), (F.sum("_n") - 1).cast("double")).alias("mean_gap_days"),
        F.min(F.coalesce(same_day, F.col("_gap"))).alias("shortest_gap_days"),
        F.max(F.coalesce(F.col("_gap"), same_day)).alias("longest_gap_days"),
        F.coalesce(F.max(again), F.lit(False)).alias(f"ordered_again_{within_days}d"))
    regions = dim_customers.select("customer_key", F.col("region").alias("customer_region"))
    found = gaps.join(regions, "customer_key", "left")
    shares = found.groupBy("customer_region").agg(
        F.avg(F.col(f"ordered_again_{within_days}d").cast("double")).alias("region_reorder_share"))
    return null_safe_join(found, shares, ["customer_region"], "left").select(
        "customer_key", "customer_region", "order_count", "mean_gap_days", "shortest_gap_days",
        "longest_gap_days", f"ordered_again_{within_days}d", "region_reorder_share")


def customer_cohort_retention(fct_orders: DataFrame) -> DataFrame:
    """Customers by the month of their first order: how many order in each later month, and for
    how much, months without orders included."""
    monthly = (fct_orders.filter(F.col("customer_key").isNotNull())
               .groupBy("customer_key", F.trunc("order_date", "month").alias("_month"))
               .agg(F.sum("gross_item_sales_amount").alias("_revenue")))
    cohort = F.min("_month").over(Window.partitionBy("customer_key"))
    cells = (monthly.withColumn("cohort_month", cohort)
             .withColumn("months_since", F.months_between("_month", "cohort_month").cast("int"))
             .groupBy("cohort_month", "months_since")
             .agg(F.count(F.lit(1)).alias("active_customers"),
                  F.sum("_revenue").cast("decimal(38,2)").alias("revenue")))
    # One row per cell, so this window is bounded by the calendar.
    newest = F.max(F.add_months("cohort_month", F.col("months_since"))).over(
        Window.partitionBy(F.lit(0)))
    grid = (cells.withColumn("_newest", newest).filter(F.col("months_since") == 0)
            .select("cohort_month", F.col("active_customers").alias("cohort_customers"),
                    F.explode(F.sequence(F.lit(0), F.months_between("_newest", "cohort_month")
                                         .cast("int"))).alias("months_since")))
    active = F.coalesce("active_customers", F.lit(0))
    return grid.join(cells, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_customers", active.alias("active_customers"),
        (active / F.col("cohort_customers")).cast("double").alias("retention_rate"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"))
