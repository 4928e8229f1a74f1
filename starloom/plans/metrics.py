"""Business metrics over the two facts, sliced by time grain and dimensions.

A metric is an aggregate column (``MEASURES``) or a ratio of two aggregates computed after
aggregation. Ratios are one double division of exact sums, null on a zero divisor.
Metrics that span both facts aggregate each fact on its own and then drill across.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import customer_balance_segment
from starloom.operators.drill import drill_across, null_safe_join
from starloom.operators.windows import (
    months_lower, rolling_distinct, running_totals, sketch_distinct, trailing_sums,
)

# Aggregate columns of the simple metrics; each reads one fact.
MEASURES = {
    # On orders.
    "total_revenue": lambda: F.sum("gross_item_sales_amount").cast("decimal(38,2)"),
    "total_customers": lambda: F.count_distinct("customer_key"),
    # On lines.
    "total_expense": lambda: F.sum("supplier_cost"),
    "total_supplier_revenue": lambda: F.sum("net_item_sales_amount"),
    "total_supplier_gross_revenue": lambda: F.sum("gross_item_sales_amount"),
    "total_items_sold": lambda: F.sum("quantity").cast("bigint"),
    "total_gross_sales": lambda: F.sum("gross_item_sales_amount"),
    "average_gross_sales": lambda: (F.sum("gross_item_sales_amount").cast("double")
                                    / F.count("gross_item_sales_amount")),
}

# Grains of the time dimension: name -> truncation of a date or timestamp column.
GRAINS = {
    "day": lambda c: c.cast("date"),
    "week": lambda c: F.date_trunc("week", c).cast("date"),
    "month": lambda c: F.trunc(c.cast("date"), "month"),
    "quarter": lambda c: F.trunc(c.cast("date"), "quarter"),
    "year": lambda c: F.trunc(c.cast("date"), "year"),
    "hour": lambda c: F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                           F.lit(0), F.lit(0)),
}


def ratio(numerator: str, denominator: str) -> Column:
    """numerator / denominator as a double, null when the divisor is 0 or null."""
    return F.try_divide(F.col(numerator).cast("double"), F.col(denominator).cast("double"))


def with_time_grain(fact: DataFrame, grain: str, column: str = "order_date",
                    alias: str | None = None) -> DataFrame:
    """Add the fact's time column truncated to a grain (``metric_time__<grain>`` by default)."""
    return fact.withColumn(alias or f"metric_time__{grain}", GRAINS[grain](F.col(column)))


def slice_metrics(fact: DataFrame, metrics: list[str], by: list[str] | None = None,
                  grain: str | None = None, time_alias: str | None = None,
                  where: Column | None = None, time_column: str = "order_date") -> DataFrame:
    """Simple metrics of one fact grouped by a time grain and dimension columns."""
    if where is not None:
        fact = fact.filter(where)
    keys = list(by or [])
    if grain:
        alias = time_alias or f"metric_time__{grain}"
        fact = with_time_grain(fact, grain, time_column, alias)
        keys = [alias] + keys
    return fact.groupBy(*keys).agg(*[MEASURES[m]().alias(m) for m in metrics])


def metric_total_revenue_daily(fct_orders: DataFrame) -> DataFrame:
    return slice_metrics(fct_orders, ["total_revenue"], grain="day", time_alias="metric_time")


def metric_total_customers_monthly(fct_orders: DataFrame) -> DataFrame:
    return slice_metrics(fct_orders, ["total_customers"], grain="month")


def line_sales_metrics_monthly(fct_order_items: DataFrame) -> DataFrame:
    return slice_metrics(fct_order_items, [
        "total_expense", "total_supplier_revenue", "total_supplier_gross_revenue",
        "total_gross_sales", "total_items_sold", "average_gross_sales"], grain="month")


def metric_revenue_per_customer_monthly(fct_orders: DataFrame) -> DataFrame:
    return (slice_metrics(fct_orders, ["total_revenue", "total_customers"], grain="month")
            .withColumn("average_revenue_per_customer",
                        ratio("total_revenue", "total_customers")))


def metric_items_per_sale_monthly(fct_order_items: DataFrame) -> DataFrame:
    """Units sold per unit of gross sales, the ratio as the business defines it."""
    return (slice_metrics(fct_order_items, ["total_items_sold", "total_gross_sales"],
                          grain="month")
            .withColumn("average_items_per_sale", ratio("total_items_sold", "total_gross_sales")))


def revenue_by_order_hour(fct_orders: DataFrame) -> DataFrame:
    return (with_time_grain(fct_orders, "hour", "order_time")
            .groupBy("metric_time__hour")
            .agg(MEASURES["total_revenue"]().alias("total_revenue"),
                 F.count(F.lit(1)).alias("order_count")))


def profit(revenue_and_expense: DataFrame) -> DataFrame:
    return revenue_and_expense.withColumn(
        "total_profit", (F.col("total_revenue") - F.col("total_expense")).cast("decimal(38,2)"))


def total_profit(fct_orders: DataFrame, fct_order_items: DataFrame, by: list[str] | None = None,
                 grain: str | None = "month") -> DataFrame:
    """Order revenue minus line expense, each aggregated on its own fact, then drilled across."""
    revenue = slice_metrics(fct_orders, ["total_revenue"], by, grain)
    expense = slice_metrics(fct_order_items, ["total_expense"], by, grain)
    keys = ([f"metric_time__{grain}"] if grain else []) + list(by or [])
    return profit(drill_across(revenue, expense, keys))


def total_profit_monthly(fct_orders: DataFrame, fct_order_items: DataFrame) -> DataFrame:
    return total_profit(fct_orders, fct_order_items, grain="month")


def daily_revenue(fct_orders: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Revenue and order count per order day (and group): the input of windowed metrics."""
    return fct_orders.groupBy(*(by or []), F.col("order_date").alias("day")).agg(
        MEASURES["total_revenue"]().alias("revenue"), F.count(F.lit(1)).alias("orders"))


def cumulative_revenue_total(fct_orders: DataFrame, spine: DataFrame) -> DataFrame:
    """All-time running revenue on each spine day from the first order on."""
    totals = running_totals(daily_revenue(fct_orders), "day", ["revenue"], spine, "date_day")
    return totals.select(F.col("date_day").alias("metric_time"),
                         F.col("revenue").cast("decimal(38,2)").alias("cumulative_revenue_total"))


def period_first(daily: DataFrame, day: str, values: list[str], grain: str,
                 by: list[str] | None = None, alias: str | None = None) -> DataFrame:
    """Report daily values at a coarser grain as their value on the period's first day."""
    period = alias or f"{day}__{grain}"
    return (daily.withColumn(period, GRAINS[grain](F.col(day)))
            .groupBy(period, *(by or []))
            .agg(*[F.min_by(v, F.col(day)).alias(v) for v in values]))


def cumulative_revenue_month_start(cumulative: DataFrame) -> DataFrame:
    return period_first(cumulative, "metric_time", ["cumulative_revenue_total"], "month",
                        alias="metric_time__month")


def cumulative_revenue_ttm(fct_orders: DataFrame, spine: DataFrame,
                           by: list[str] | None = None) -> DataFrame:
    """Trailing twelve calendar months of revenue per spine day (and group)."""
    sums = trailing_sums(daily_revenue(fct_orders, by), "day", ["revenue", "orders"], spine,
                         "date_day", months_lower(12), by)
    return sums.filter(F.col("orders") > 0).select(
        F.col("date_day").alias("metric_time"), *(by or []),
        F.col("revenue").cast("decimal(38,2)").alias("cumulative_revenue_ttm"))


def cumulative_revenue_ttm_by_region(fct_orders: DataFrame, dim_customers: DataFrame,
                                     spine: DataFrame) -> DataFrame:
    """Trailing twelve-month revenue per spine day and customer region.

    Revenue is summed per (customer, day) before the region lookup, so a customer with a large
    share of orders reaches the join as one row per day.
    """
    per_customer = daily_revenue(fct_orders, ["customer_key"])
    regions = dim_customers.select("customer_key", F.col("region").alias("customer_region"))
    daily = (per_customer.join(regions, "customer_key", "left")
             .groupBy("customer_region", "day")
             .agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
                  F.sum("orders").alias("orders")))
    sums = trailing_sums(daily, "day", ["revenue", "orders"], spine, "date_day", months_lower(12),
                         ["customer_region"])
    return sums.filter(F.col("orders") > 0).select(
        F.col("date_day").alias("metric_time"), "customer_region",
        F.col("revenue").cast("decimal(38,2)").alias("cumulative_revenue_ttm"))


def with_customer(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Add customer region, nation, market segment and balance segment to a fact.

    A fact row whose customer is not in the dimension gets nulls.
    """
    customers = dim_customers.select(
        "customer_key", F.col("region").alias("customer__region"),
        F.col("nation").alias("customer__nation"),
        F.col("market_segment").alias("customer__market_segment"),
        customer_balance_segment(F.col("account_balance")).alias("balance_segment"))
    return fact.join(customers, "customer_key", "left")


def with_supplier(rows: DataFrame, dim_suppliers: DataFrame) -> DataFrame:
    """Add supplier nation, region and balance band by ``supplier_key`` (nulls when unmatched)."""
    from starloom.functions import supplier_balance_band
    suppliers = dim_suppliers.select(
        "supplier_key", F.col("nation").alias("supplier_nation"),
        F.col("region").alias("supplier_region"),
        supplier_balance_band(F.col("account_balance")).alias("supplier_account_balance"))
    return rows.join(suppliers, "supplier_key", "left")


def weekly_customers(fct_orders: DataFrame, spine: DataFrame) -> DataFrame:
    return rolling_distinct(fct_orders, "order_date", "customer_key", spine, "date_day",
                            lambda d: F.date_add(d, 6), "weekly_customers") \
        .withColumnRenamed("date_day", "metric_time")


def month_window_last_day(day: Column) -> Column:
    """The last day D whose trailing calendar month (D - 1 month, D] still contains ``day``."""
    nxt = F.add_months(day, 1)
    return F.when(F.add_months(nxt, -1) < day, nxt).otherwise(F.date_sub(nxt, 1))


def monthly_customers(fct_orders: DataFrame, spine: DataFrame) -> DataFrame:
    return rolling_distinct(fct_orders, "order_date", "customer_key", spine, "date_day",
                            month_window_last_day, "monthly_customers") \
        .withColumnRenamed("date_day", "metric_time")


def approx_weekly_customers(fct_orders: DataFrame, spine: DataFrame) -> DataFrame:
    return sketch_distinct(fct_orders, "order_date", "customer_key", spine, "date_day", 7,
                           "weekly_customers").withColumnRenamed("date_day", "metric_time")


def approx_monthly_customers_by_region(fct_orders: DataFrame,
                                       dim_customers: DataFrame) -> DataFrame:
    regions = dim_customers.select("customer_key", F.col("region").alias("customer_region"))
    per_customer = fct_orders.select(GRAINS["month"](F.col("order_date"))
                                     .alias("metric_time__month"), "customer_key").distinct()
    return (per_customer.join(regions, "customer_key", "left")
            .groupBy("metric_time__month", "customer_region")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", 14))
                 .cast("bigint").alias("total_customers")))


def monthly_revenue_summary(fct_orders: DataFrame, since: dt.date) -> DataFrame:
    """Revenue, customers and revenue per customer by month and order status since a date."""
    return (slice_metrics(fct_orders, ["total_revenue", "total_customers"],
                          by=[F.col("status_code").alias("order__status_code")], grain="month",
                          where=F.col("order_date") >= F.lit(since))
            .withColumn("average_revenue_per_customer",
                        ratio("total_revenue", "total_customers")))


def sales_metrics_by_region(fct_orders: DataFrame, fct_order_items: DataFrame,
                            dim_customers: DataFrame) -> DataFrame:
    """Revenue, expense and profit by day and customer region and nation.

    Each fact is first summed per (day, customer), which makes a customer with many orders one
    row per day before the dimension lookup.
    """
    keys = ["metric_time__day", "customer__region", "customer__nation"]

    def per_fact(fact: DataFrame, measure: str) -> DataFrame:
        daily = fact.groupBy(F.col("order_date").alias("metric_time__day"), "customer_key") \
            .agg(MEASURES[measure]().alias(measure))
        return (with_customer(daily, dim_customers).groupBy(*keys)
                .agg(F.sum(measure).cast(daily.schema[measure].dataType).alias(measure)))

    both = drill_across(per_fact(fct_orders, "total_revenue"),
                        per_fact(fct_order_items, "total_expense"), keys)
    return profit(both)


def dimension_slices(fct_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Revenue per day and customer for each value of the customer and order dimensions.

    Orders are summed per (customer, day, status) before the lookup. An order without a customer
    row counts under a null value.
    """
    daily = fct_orders.groupBy("customer_key", "order_date", "status_code").agg(
        F.sum("gross_item_sales_amount").cast("decimal(38,2)").alias("revenue"))
    customers = dim_customers.select("customer_key", "region", "nation", "market_segment")
    values = {"customer_region": "region", "customer_nation": "nation",
              "customer_market_segment": "market_segment", "order_status_code": "status_code"}
    pairs = F.array(*[F.struct(F.lit(name).alias("dimension_name"),
                               F.col(column).alias("dimension_value"))
                      for name, column in values.items()])
    return (daily.join(customers, "customer_key", "left")
            .select("customer_key", "order_date", "revenue", F.explode(pairs).alias("_d"))
            .groupBy("_d.dimension_name", "_d.dimension_value", "customer_key", "order_date")
            .agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue")))


def cumulative_metrics_by_dimension(slices: DataFrame, spine: DataFrame) -> DataFrame:
    """All-time and trailing twelve-month revenue, and weekly and monthly customers, per spine day
    and dimension value; null where the window holds no order."""
    by = ["dimension_name", "dimension_value"]
    daily = slices.groupBy(*by, F.col("order_date").alias("day")).agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    total = running_totals(daily, "day", ["revenue"], spine, "date_day", by) \
        .withColumnRenamed("revenue", "cumulative_revenue_total")
    year = trailing_sums(daily, "day", ["revenue", "orders"], spine, "date_day", months_lower(12), by) \
        .filter(F.col("orders") > 0).drop("orders") \
        .withColumnRenamed("revenue", "cumulative_revenue_ttm")
    result = null_safe_join(total, year, [*by, "date_day"], "left")
    for name, last_day in (("weekly_customers", lambda d: F.date_add(d, 6)),
                           ("monthly_customers", month_window_last_day)):
        counted = rolling_distinct(slices, "order_date", "customer_key", spine, "date_day",
                                   last_day, name, by)
        result = null_safe_join(result, counted, [*by, "date_day"], "left")
    return result.select(
        F.col("date_day").alias("metric_time"), *by,
        *[F.col(c).cast("decimal(38,2)").alias(c)
          for c in ("cumulative_revenue_total", "cumulative_revenue_ttm")],
        "weekly_customers", "monthly_customers")
