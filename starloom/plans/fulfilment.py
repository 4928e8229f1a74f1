"""Reports on order lines under way: stock promised to them, who delays orders, risk of a return."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.plans.metrics import with_supplier


def allocate_stock(fct_order_items: DataFrame, part_suppliers: DataFrame, since: dt.date) -> DataFrame:
    """Promise each offer's stock to its lines shipping on or after ``since``, earliest first.

    Lines of one day go by order and line number; the last line served may be filled in part. An
    offer of unknown stock promises nothing known. Quantities are summed per day first, so that a
    part in heavy demand is ordered line by line only within each day.
    """
    offer, day = ["part_key", "supplier_key"], ["part_key", "supplier_key", "ship_date"]
    lines = fct_order_items.filter(F.col("ship_date") >= F.lit(since)).select(
        "order_item_key", "order_key", "line_number", *day, "quantity")

    def earlier(quantity: str, within: list[str], *order: str):
        window = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(quantity).over(window), F.lit(0))

    days = lines.groupBy(*day).agg(F.sum("quantity").alias("demand")) \
        .select(*day, earlier("demand", offer, "ship_date").alias("days_before"))
    stock = part_suppliers.select(*offer, "available_quantity")
    taken = F.col("days_before") + earlier("quantity", day, "order_key", "line_number")
    left = F.greatest(F.col("available_quantity") - taken, F.lit(0))
    allocated = F.when(F.col("available_quantity").isNotNull(), F.least(left, F.col("quantity")))
    return (lines.join(days, day).join(stock, offer)
            .select("order_item_key", *day, "quantity", allocated.alias("allocated_quantity"))
            .withColumn("short_quantity", F.col("quantity") - F.col("allocated_quantity")))


def suppliers_delaying_orders(order_items: DataFrame, dim_suppliers: DataFrame) -> DataFrame:
    """Per supplier its orders, those it was late in, and those that it alone kept waiting.

    The last are orders of several suppliers in which all the others were on time.
    """
    late = F.coalesce(F.col("receipt_date") > F.col("commit_date"), F.lit(False))
    shares = order_items.groupBy("order_key", "supplier_key").agg(F.max(late).alias("late"))
    totals = shares.groupBy("supplier_key").agg(F.count(F.lit(1)).alias("total_orders"),
                                                F.count_if("late").alias("late_orders"))
    delayed = (shares.groupBy("order_key")
               .agg(F.count(F.lit(1)).alias("suppliers"), F.count_if("late").alias("late_suppliers"),
                    F.max(F.when(F.col("late"), F.col("supplier_key"))).alias("supplier_key"))
               .filter("suppliers > 1 AND late_suppliers = 1")
               .groupBy("supplier_key").agg(F.count(F.lit(1)).alias("solely_delayed_orders")))
    return with_supplier(totals.join(delayed, "supplier_key", "left"), dim_suppliers).select(
        "supplier_key", "supplier_nation", "supplier_region", "supplier_account_balance",
        "total_orders", "late_orders",
        F.coalesce("solely_delayed_orders", F.lit(0)).alias("solely_delayed_orders"))


def returns_known_at_order(order_items: DataFrame) -> DataFrame:
    """Per line, the received and returned lines of its customer, part and supplier known by then.

    Takes ``order_items`` with ``return_flag``. An outcome is known from the day after the receipt. Lines
    are counted per key and day before the running totals, so a busy supplier is one row a day there.
    """
    known = F.col("receipt_date").isNotNull() & F.col("return_flag").isin("returned", "accepted")
    returned = known & (F.col("return_flag") == "returned")
    own = F.col("receipt_date") < F.col("order_date")
    lines = order_items.select(
        "order_item_key", "order_date", "receipt_date", "customer_key", "part_key", "supplier_key",
        F.coalesce(known, F.lit(False)).cast("bigint").alias("received"),
        F.coalesce(returned, F.lit(False)).cast("bigint").alias("returned"))
    result = lines
    for name in ("customer", "part", "supplier"):
        key = f"{name}_key"
        before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        outcomes = lines.filter("received = 1").select(key, F.col("receipt_date").alias("day"),
                                                       "received", "returned")
        asked = lines.select(key, F.col("order_date").alias("day"), F.lit(0).alias("received"),
                             F.lit(0).alias("returned"))
        days = (outcomes.unionByName(asked).filter(F.col(key).isNotNull()).groupBy(key, "day")
                .agg(F.sum("received").alias("received"), F.sum("returned").alias("returned"))
                .select(key, F.col("day").alias("order_date"),
                        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{name}_{c}")
                          for c in ("received", "returned")]))
        result = result.join(days, [key, "order_date"], "left")
    return result.select("order_item_key", "order_date", *[
        (F.col(f"{name}_{c}") - F.when(own, F.col(c)).otherwise(0)).alias(f"{name}_{c}")
        for name in ("customer", "part", "supplier") for c in ("received", "returned")])
