"""Business reports that combine facts with dimension attributes.

Facts are summed per dimension key before they meet the dimension, so a customer or supplier
holding a large share of rows arrives at the join as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import customer_balance_segment, supplier_balance_band
from starloom.operators.windows import running_totals
from starloom.plans.metrics import with_supplier


def revenue_by_customer_segment(fct_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Revenue, customers and orders by customer region, market segment and balance segment."""
    per_customer = fct_orders.groupBy("customer_key").agg(
        F.sum("gross_item_sales_amount").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    customers = dim_customers.select(
        "customer_key", F.col("region").alias("customer__region"),
        F.col("market_segment").alias("customer__market_segment"),
        customer_balance_segment(F.col("account_balance")).alias("balance_segment"))
    return (per_customer.join(customers, "customer_key", "left")
            .groupBy("customer__region", "customer__market_segment", "balance_segment")
            .agg(F.sum("revenue").cast("decimal(38,2)").alias("total_revenue"),
                 F.count("customer_key").alias("total_customers"),
                 F.sum("orders").cast("bigint").alias("order_count")))


def customer_value_profile(dim_customers: DataFrame, agg_customer_orders: DataFrame) -> DataFrame:
    activity = agg_customer_orders.select("customer_key", "total_orders", "total_net_sales",
                                          "total_returns")
    return (dim_customers.join(activity, "customer_key", "left")
            .select("customer_key", "region", "market_segment",
                    customer_balance_segment(F.col("account_balance")).alias("balance_segment"),
                    "lifetime_value", "tier_name", "is_high_value",
                    F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
                    "total_net_sales",
                    F.coalesce("total_returns", F.lit(0)).cast("bigint").alias("total_returns")))


def supplier_scorecard(dim_suppliers: DataFrame, agg_supplier_orders: DataFrame,
                       part_suppliers: DataFrame) -> DataFrame:
    """Sales, margin, balance band and offer stock position per supplier."""
    sales = agg_supplier_orders.select("supplier_key", "total_orders", "total_net_sales",
                                       "gross_margin")
    offers = part_suppliers.groupBy("supplier_key").agg(
        F.count(F.lit(1)).alias("offer_count"),
        F.count_if(F.col("stock_status") == "Out of Stock").cast("bigint")
        .alias("out_of_stock_offers"),
        F.sum("total_inventory_value").cast("decimal(38,2)").alias("inventory_value"))
    return (dim_suppliers.join(sales, "supplier_key", "left").join(offers, "supplier_key", "left")
            .select("supplier_key", "region",
                    supplier_balance_band(F.col("account_balance")).alias("balance_band"),
                    F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
                    "total_net_sales", "gross_margin",
                    F.coalesce("offer_count", F.lit(0)).cast("bigint").alias("offer_count"),
                    F.coalesce("out_of_stock_offers", F.lit(0)).cast("bigint")
                    .alias("out_of_stock_offers"),
                    "inventory_value"))


def inventory_by_stock_status(part_suppliers: DataFrame, stg_nations: DataFrame) -> DataFrame:
    """Offers, stock and inventory value by supplier nation and stock status."""
    per_nation = part_suppliers.groupBy("nation_key", "stock_status").agg(
        F.count(F.lit(1)).alias("offers"), F.sum("available_quantity").alias("quantity"),
        F.sum("total_inventory_value").alias("value"), F.sum("supply_margin").alias("margin"),
        F.count("supply_margin").alias("margins"))
    nations = stg_nations.select("nation_key", F.col("name").alias("nation"))
    return (per_nation.join(nations, "nation_key", "left")
            .groupBy("nation", "stock_status")
            .agg(F.sum("offers").cast("bigint").alias("offer_count"),
                 F.sum("quantity").cast("bigint").alias("total_available_quantity"),
                 F.sum("value").cast("decimal(38,2)").alias("total_inventory_value"),
                 F.try_divide(F.sum("margin").cast("double"), F.sum("margins").cast("double"))
                 .alias("avg_supply_margin")))


def sales_by_ship_month_and_mode(fct_order_items: DataFrame) -> DataFrame:
    return (fct_order_items.groupBy(F.trunc("ship_date", "month").alias("ship_month"), "ship_mode")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.sum("gross_item_sales_amount").alias("total_gross_sales"),
                 F.sum("net_item_sales_amount").alias("total_net_sales"),
                 F.count_if(F.col("receipt_date") > F.col("commit_date")).cast("bigint")
                 .alias("late_deliveries"),
                 F.count_if(F.col("is_return")).cast("bigint").alias("returned_lines")))


def with_order(fct_order_items: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Add the order's status and priority attributes to lines (nulls when unmatched)."""
    orders = fct_orders.select(
        "order_key", F.col("status_code").alias("order_status_code"),
        F.col("status_label").alias("order_status_label"),
        F.col("priority_code").alias("order_priority_code"),
        F.col("priority_label").alias("order_priority_label"), "is_high_priority",
        F.col("clerk_name").alias("clerk_on_order"))
    return fct_order_items.join(orders, "order_key", "left")


def line_sales_by_order_priority(fct_order_items: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Supplier revenue and items sold by order year, priority label and status label.

    Lines are summed per order first (an order's lines share its date and attributes).
    """
    per_order = fct_order_items.groupBy("order_key", "order_date").agg(
        F.sum("net_item_sales_amount").alias("net"), F.sum("quantity").alias("items"),
        F.count(F.lit(1)).alias("lines"))
    lines = with_order(per_order, fct_orders)
    return (lines.groupBy(F.trunc("order_date", "year").alias("order_year"),
                          "order_priority_label", "order_status_label")
            .agg(F.sum("net").cast("decimal(26,3)").alias("total_supplier_revenue"),
                 F.sum("items").cast("bigint").alias("total_items_sold"),
                 F.sum(F.when(F.col("is_high_priority"), F.col("lines")).otherwise(0))
                 .cast("bigint").alias("high_priority_lines")))


def supplier_revenue_by_balance_band(fct_order_items: DataFrame,
                                     dim_suppliers: DataFrame) -> DataFrame:
    per_supplier = fct_order_items.groupBy("supplier_key").agg(
        F.sum("net_item_sales_amount").alias("net"), F.sum("gross_item_sales_amount").alias("gross"),
        F.sum("supplier_cost").alias("cost"))
    return (with_supplier(per_supplier, dim_suppliers)
            .groupBy("supplier_region", F.col("supplier_account_balance").alias("balance_band"))
            .agg(F.sum("net").cast("decimal(26,3)").alias("total_supplier_revenue"),
                 F.sum("gross").cast("decimal(22,2)").alias("total_supplier_gross_revenue"),
                 F.sum("cost").cast("decimal(22,2)").alias("total_expense")))


def returns_by_supplier_nation_monthly(fct_order_items: DataFrame,
                                       stg_nations: DataFrame) -> DataFrame:
    per_nation = fct_order_items.groupBy(F.trunc("order_date", "month").alias("order_month"),
                                         "nation_key").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("is_return")).alias("returned"))
    nations = stg_nations.select("nation_key", F.col("name").alias("supplier_nation"))
    return (per_nation.join(nations, "nation_key", "left")
            .groupBy("order_month", "supplier_nation")
            .agg(F.sum("lines").cast("bigint").alias("line_count"),
                 F.sum("returned").cast("bigint").alias("returned_lines"))
            .withColumn("return_rate", (F.col("returned_lines") / F.col("line_count"))
                        .cast("double")))


def profit_by_customer_region_monthly(fct_orders: DataFrame, fct_order_items: DataFrame,
                                      dim_customers: DataFrame) -> DataFrame:
    """Order revenue minus line expense per order month and customer region.

    Each fact is summed per (month, customer) before the region lookup, then per region, and
    the two are combined only after aggregation; a side without the group gives nulls.
    """
    from starloom.operators.drill import drill_across

    regions = dim_customers.select("customer_key", F.col("region").alias("customer__region"))
    keys = ["metric_time__month", "customer__region"]

    def per_region(fact: DataFrame, name: str, value) -> DataFrame:
        per_customer = fact.groupBy(F.trunc("order_date", "month").alias("metric_time__month"),
                                    "customer_key").agg(value.alias(name))
        return (per_customer.join(regions, "customer_key", "left").groupBy(*keys)
                .agg(F.sum(name).cast(per_customer.schema[name].dataType).alias(name)))

    revenue = per_region(fct_orders, "total_revenue",
                         F.sum("gross_item_sales_amount").cast("decimal(38,2)"))
    expense = per_region(fct_order_items, "total_expense", F.sum("supplier_cost"))
    return drill_across(revenue, expense, keys).withColumn(
        "total_profit", (F.col("total_revenue") - F.col("total_expense")).cast("decimal(38,2)"))


def supplier_offer_coverage(order_items: DataFrame, part_suppliers: DataFrame) -> DataFrame:
    """Per supplier on priced lines: lines with and without a part-supplier offer.

    Lines without an offer are the ones the line fact drops. Lines are counted per
    (supplier, part) before the offer lookup.
    """
    per_pair = order_items.groupBy("supplier_key", "part_key").agg(
        F.count(F.lit(1)).alias("lines"))
    offers = part_suppliers.select("supplier_key", "part_key").distinct() \
        .withColumn("_offered", F.lit(True))
    flagged = per_pair.join(offers, ["supplier_key", "part_key"], "left")
    return (flagged.groupBy("supplier_key")
            .agg(F.sum("lines").cast("bigint").alias("order_lines"),
                 F.sum(F.when(F.col("_offered"), F.col("lines")).otherwise(0)).cast("bigint")
                 .alias("lines_with_offer"))
            .withColumn("lines_without_offer", F.col("order_lines") - F.col("lines_with_offer"))
            .withColumn("coverage", (F.col("lines_with_offer") / F.col("order_lines"))
                        .cast("double")))


def fulfilment_lag_by_ship_mode(fct_order_items: DataFrame) -> DataFrame:
    """Delivery lag per ship month and ship mode: mean days from order to ship and from ship
    to receipt (received lines only), and the share of received lines that arrived late."""
    lines = fct_order_items.select(
        F.trunc("ship_date", "month").alias("ship_month"), "ship_mode",
        F.datediff("ship_date", "order_date").alias("_to_ship"),
        F.datediff("receipt_date", "ship_date").alias("_to_receipt"),
        (F.col("receipt_date") > F.col("commit_date")).alias("_late"))
    return (lines.groupBy("ship_month", "ship_mode")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.avg("_to_ship").alias("avg_days_to_ship"),
                 F.count("_to_receipt").alias("received_lines"),
                 F.avg("_to_receipt").alias("avg_days_to_receipt"),
                 F.count_if(F.col("_late")).cast("bigint").alias("late_lines"))
            .withColumn("late_share", F.try_divide(F.col("late_lines").cast("double"),
                                                   F.col("received_lines").cast("double"))))


def sourcing_savings_by_part(fct_order_items: DataFrame, part_suppliers: DataFrame) -> DataFrame:
    """What each part's lines cost at the suppliers used, against its cheapest supplier.

    Lines and offers without a cost do not count; of equally cheap suppliers the lowest key is
    named.
    """
    bought = (fct_order_items.filter(F.col("supplier_cost").isNotNull()).groupBy("part_key")
              .agg(F.sum("quantity").cast("bigint").alias("quantity"),
                   F.sum(F.col("supplier_cost") * F.col("quantity")).cast("decimal(38,2)")
                   .alias("actual_cost")))
    cheapest = (part_suppliers.filter(F.col("cost").isNotNull()).groupBy("part_key")
                .agg(F.min(F.struct("cost", "supplier_key")).alias("_best")))
    return (bought.join(cheapest, "part_key", "inner")
            .withColumn("cheapest_supplier_key", F.col("_best.supplier_key"))
            .withColumn("cheapest_cost", (F.col("_best.cost") * F.col("quantity"))
                        .cast("decimal(38,2)"))
            .withColumn("saving", (F.col("actual_cost") - F.col("cheapest_cost"))
                        .cast("decimal(38,2)")).drop("_best"))


def active_orders_by_supplier_region(order_items: DataFrame, dim_suppliers: DataFrame,
                                     spine: DataFrame) -> DataFrame:
    """Orders awaiting goods on each spine day, and the value outstanding, by supplier region.

    A line is outstanding from its order date to the day before its receipt, or to the end when
    it has none. Lines are gathered per order (a handful each) and turned into daily changes; the
    running sum of those gives every day's state.
    """
    suppliers = dim_suppliers.select("supplier_key", F.col("region").alias("supplier_region"))
    open_lines = order_items.filter(F.col("receipt_date").isNull()
                                    | (F.col("receipt_date") > F.col("order_date")))

    def change(day, orders, lines, amount):
        return F.struct(day.alias("day"), orders.cast("bigint").alias("active_orders"),
                        lines.cast("bigint").alias("outstanding_lines"),
                        amount.cast("decimal(38,2)").alias("outstanding_amount"))

    zero = F.lit(0)
    received = F.when(F.col("receipt_date").isNotNull(), change(
        F.col("receipt_date"), zero, F.lit(-1), -F.col("gross_item_sales_amount")))
    orders = (open_lines.join(suppliers, "supplier_key", "left")
              .groupBy("supplier_region", "order_key")
              .agg(F.min("order_date").alias("_start"), F.count(F.lit(1)).alias("_lines"),
                   F.sum("gross_item_sales_amount").alias("_amount"),
                   F.when(F.count("receipt_date") == F.count(F.lit(1)), F.max("receipt_date"))
                   .alias("_end"), F.collect_list(received).alias("_received")))
    opened = change(F.col("_start"), F.lit(1), F.col("_lines"), F.col("_amount"))
    closed = change(F.col("_end"), F.lit(-1), zero, zero)
    values = ["active_orders", "outstanding_lines", "outstanding_amount"]
    daily = (orders.select("supplier_region", F.explode(
        F.concat(F.array(opened, closed), "_received")).alias("_c"))
        .select("supplier_region", "_c.*").filter(F.col("day").isNotNull())
        .groupBy("supplier_region", "day").agg(*[F.sum(v).alias(v) for v in values]))
    state = running_totals(daily, "day", values, spine, "date_day", ["supplier_region"])
    return state.filter(F.col("outstanding_lines") > 0).select(
        F.col("date_day").alias("metric_time"), "supplier_region",
        F.col("active_orders").cast("bigint").alias("active_orders"),
        F.col("outstanding_lines").cast("bigint").alias("outstanding_lines"),
        F.col("outstanding_amount").cast("decimal(38,2)").alias("outstanding_amount"))


def parts_bought_together(order_items: DataFrame, tasks: int) -> DataFrame:
    """Pairs of parts that share an order, and how much more often than by chance (lift above 1).

    Orders are joined with themselves on the order key, which spreads an order of very many parts over
    tasks; parts' own orders are counted apart from the pairs. Orders are dealt out to a given number
    of ``tasks``: their rows are short and make several pairs each, so partitions merged by their
    size on disk would take too much memory.
    """
    baskets = order_items.select("order_key", "part_key").repartition(tasks, "order_key").distinct()
    part_orders = baskets.groupBy("part_key").agg(F.count(F.lit(1)).alias("part_orders"))
    other_orders = part_orders.toDF("other_part_key", "other_part_orders")
    others = baskets.withColumnRenamed("part_key", "other_part_key")
    all_orders = order_items.agg(F.count_distinct("order_key")).scalar()
    return (baskets.join(others, "order_key").filter("part_key < other_part_key")
            .groupBy("part_key", "other_part_key").agg(F.count(F.lit(1)).alias("shared_orders"))
            .join(part_orders, "part_key").join(other_orders, "other_part_key")
            .select("part_key", "other_part_key", "shared_orders", "part_orders", "other_part_orders",
                    (F.col("shared_orders").cast("double") * all_orders
                     / (F.col("part_orders").cast("double") * F.col("other_part_orders"))).alias("lift")))
