"""Revenue, orders and exact distinct customers for every time grain and combination of dimensions.

Distinct customers do not add up over periods or order statuses, but they do over regions and
segments, as every customer has one of each. So customers are told apart only once per period, and
once more per status; every combination of dimensions is then a plain sum of few rows.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.plans.metrics import GRAINS, ratio

PULSE_GRAINS = ["day", "week", "month", "quarter", "year"]
DIMENSIONS = {"region": "region", "segment": "market_segment", "status": "status_code"}
SLICES = [names for n in range(len(DIMENSIONS) + 1) for names in combinations(DIMENSIONS, n)]


def business_pulse(fct_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """One row per grain, period, slice (the dimensions in use) and combination of their values.

    Dimensions outside the slice are null; a missing value is a group of its own.
    """
    daily = fct_orders.groupBy("order_date", "customer_key", "status_code").agg(
        F.count("*").alias("orders"), F.sum("gross_item_sales_amount").alias("revenue"))
    periods = F.array(*[F.struct(F.lit(g).alias("grain"), GRAINS[g](F.col("order_date")).alias("period_start"))
                        for g in PULSE_GRAINS])
    period = ["grain", "period_start"]
    per_customer = (daily.select("*", F.inline(periods)).groupBy(*period, "customer_key", "status_code")
                    .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")))
    # Of a customer's statuses in a period, the first one also counts the customer.
    place = F.row_number().over(Window.partitionBy(*period, "customer_key").orderBy("status_code"))
    known = F.col("customer_key").isNotNull()
    cells = (per_customer.withColumn("place", place)
             .join(dim_customers.select("customer_key", "region", "market_segment"), "customer_key", "left")
             .groupBy(*period, *DIMENSIONS.values())
             .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"),
                  F.count_if(known).alias("with_status"), F.count_if(known & (F.col("place") == 1)).alias("once")))
    slices = F.array(*[F.struct(
        F.lit("+".join(names)).alias("slice"),
        *[(F.col(c) if name in names else F.lit(None).cast("string")).alias(c) for name, c in DIMENSIONS.items()],
        F.col("with_status" if "status" in names else "once").alias("customers")) for names in SLICES])
    return (cells.select(*period, "orders", "revenue", F.inline(slices))
            .groupBy(*period, "slice", *DIMENSIONS.values())
            .agg(F.sum("orders").alias("order_count"), F.sum("revenue").cast("decimal(38,2)").alias("total_revenue"),
                 F.sum("customers").alias("total_customers"))
            .withColumn("average_revenue_per_customer", ratio("total_revenue", "total_customers")))
