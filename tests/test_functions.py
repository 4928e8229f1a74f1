"""Column functions and business rules on small rows built here (values made up for the test)."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from starloom.functions import (
    customer_balance_segment, customer_tier, high_value_flag, is_high_priority_order, is_return,
    line_status_label, low_value_flag, mid_value_flag, order_priority_label, packed_key,
    order_status_label, return_flag_label, stock_status, supplier_balance_band, surrogate_key,
    unpacked_key,
)
from starloom.plans.intermediate import customer_flags, customer_tiers, price_lines


def one_column(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_known_tier_cases(spark):
    customers = spark.createDataFrame([(629,), (4,), (1,), (26,)], "customer_key bigint")
    orders = spark.createDataFrame(
        [(629, D("163443")), (4, D("4134568")), (1, D("1428872")), (26, D("418512"))],
        "customer_key bigint, total_price decimal(12,2)")
    tiers = {r.customer_key: r.tier_name for r in customer_tiers(customers, orders).collect()}
    assert tiers == {629: "tier1", 4: "tier2", 1: "tier3", 26: "tier4"}


@pytest.mark.parametrize("value,tier,flags", [
    (D("-1"), "tier1", "NNN"), (D("200000"), "tier1", "NNY"), (D("200000.01"), "tier4", "NNY"),
    (D("999999.50"), None, "NNN"), (D("1000000"), "tier3", "NYN"), (D("2000000"), None, "NYN"),
    (D("2999999.50"), "tier2", "NNN"), (D("3000000"), "tier2", "NNN"),
    (D("3000000.01"), "tier2", "YNN"),
])
def test_tier_and_flag_gaps(spark, value, tier, flags):
    df = one_column(spark, [value], "decimal(24,2)")
    row = df.select(customer_tier(F.col("v")).alias("t"), high_value_flag(F.col("v")).alias("h"),
                    mid_value_flag(F.col("v")).alias("m"), low_value_flag(F.col("v")).alias("l")
                    ).first()
    assert row.t == tier and row.h + row.m + row.l == flags


def test_null_prices_give_zero_value_and_low_flag(spark):
    customers = spark.createDataFrame([(1,), (2,)], "customer_key bigint")
    orders = spark.createDataFrame([(1, None), (1, None), (None, D("5"))],
                                   "customer_key bigint, total_price decimal(12,2)")
    flags = customer_flags(customers, orders).collect()
    assert [(r.customer_key, r.lifetime_value, r.is_low_value) for r in flags] == [(1, D("0.00"), "Y")]
    assert customer_tiers(customers, orders).first().tier_name is None


def test_pricing_chain_rounds_each_step(spark):
    rows = [(D("100.00"), 3, D("0.10"), D("0.08")), (D("10.01"), 4, D("0.05"), D("0.08")),
            (D("50.00"), 0, D("0.00"), D("0.05"))]
    df = spark.createDataFrame(rows, "extended_price decimal(12,2), quantity bigint, "
                                     "discount_percentage decimal(12,2), tax_rate decimal(12,2)")
    got = [(r.base_price, r.discounted_price, r.discounted_item_sales_amount,
            r.item_discount_amount, r.item_tax_amount, r.net_item_sales_amount)
           for r in price_lines(df).collect()]
    assert got == [
        (D("33.333"), D("30.000"), D("90.000"), D("-10.000"), D("7.200"), D("97.200")),
        (D("2.503"), D("2.378"), D("9.510"), D("-0.501"), D("0.761"), D("10.270")),
        (None, None, D("50.000"), D("0.000"), D("2.500"), D("52.500")),
    ]


def test_decoders(spark):
    df = one_column(spark, ["O", "F", "P", "o", None, "1-URGENT", "2-HIGH", "2-HIGH ", "4-NOT SPECIFIED",
                            "5-LOW", "R", "A", "N"], "string")
    rows = df.select("v", order_status_label(F.col("v")).alias("s"),
                     order_priority_label(F.col("v")).alias("p"),
                     is_high_priority_order(F.col("v")).alias("h"),
                     return_flag_label(F.col("v")).alias("r"),
                     is_return(return_flag_label(F.col("v"))).alias("ret"),
                     line_status_label(F.col("v")).alias("l")).collect()
    by = {r.v: r for r in rows}
    assert by["O"].s == "open" and by["F"].s == "fulfilled" and by["P"].s == "unknown"
    assert by[None].s == "unknown" and by["o"].s == "unknown"
    assert by["1-URGENT"].p == "P0" and by["5-LOW"].p == "P4" and by["4-NOT SPECIFIED"].p is None
    assert by["2-HIGH"].h is True and by["2-HIGH "].h is False and by[None].h is None
    assert by["R"].r == "returned" and by["A"].r == "accepted" and by["N"].r == "unknown"
    assert by["A"].ret is False and by["N"].ret is True and by[None].ret is True
    assert by["P"].l == "returned" and by["F"].l == "billed" and by["O"].l == "shipped"
    assert by["N"].l is None


def test_bands(spark):
    stock = one_column(spark, [-1, 0, 99, 100, 499, 500, None], "bigint")
    assert [r[0] for r in stock.select(stock_status(F.col("v"))).collect()] == [
        "Low Stock", "Out of Stock", "Low Stock", "Normal Stock", "Normal Stock", "High Stock",
        "High Stock"]
    bal = one_column(spark, [D("-0.01"), D("0"), D("2500"), D("5000"), D("7500"), D("15000"), None],
                     "decimal(12,2)")
    assert [r[0] for r in bal.select(customer_balance_segment(F.col("v"))).collect()] == [
        "Bad Debt", "Low", "Medium", "Medium", "High", "High", "High"]
    assert [r[0] for r in bal.select(supplier_balance_band(F.col("v"))).collect()] == [
        "Negative Balance", "Low", "Low", "Medium", "Medium", "High", "High"]


def test_surrogate_key(spark):
    df = spark.createDataFrame([(1, 1), (1, 11), (11, 1), (None, 1)], "a bigint, b bigint")
    keys = [r[0] for r in df.select(surrogate_key("a", "b")).collect()]
    assert keys[0] == "ea66c06c1e1c05fa9f1aa39d98dc5bc1"
    assert len(set(keys)) == 4
    empty = spark.createDataFrame([("",)], "a string").select(surrogate_key("a")).first()[0]
    null = spark.createDataFrame([(None,)], "a string").select(surrogate_key("a")).first()[0]
    assert empty != null


def test_packed_keys_stay_apart_and_give_their_text_back(spark):
    """Keys made up for the test: hashes, and text that is nearly one."""
    keys = ["ea66c06c1e1c05fa9f1aa39d98dc5bc1", "EA66C06C1E1C05FA9F1AA39D98DC5BC1", "abc", "0abc", "ab", "AB", "", "x y", None]
    rows = spark.createDataFrame([(k,) for k in keys], "k string")
    packed = rows.groupBy(packed_key("k").alias("p")).count().select(unpacked_key("p").alias("k"), "count").collect()
    assert sorted((r.k or "-", r["count"]) for r in packed) == sorted((k or "-", 1) for k in keys)
    size = rows.limit(1).select(F.octet_length(packed_key("k")["hex"])).first()[0]
    assert size == 16
