"""Randomised checks against brute force, on rows generated here (made up for the test)."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from starloom.operators.windows import months_lower, rolling_distinct, trailing_sums
from starloom.plans.intermediate import price_lines
from starloom.plans.metrics import month_window_last_day

M = Decimal("0.001")


def money(x: Decimal) -> Decimal:
    return x.quantize(M, rounding=ROUND_HALF_UP)


def add_months(day: dt.date, n: int) -> dt.date:
    month0 = day.month - 1 + n
    year, month = day.year + month0 // 12, month0 % 12 + 1
    last = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_pricing_chain_matches_decimal_arithmetic(spark, seed):
    rng = random.Random(seed)
    rows = [(Decimal(rng.randint(1, 10_000_000)) / 100, rng.choice([0, 1, 2, 3, 7, 13, 50]),
             Decimal(rng.randint(0, 10)) / 100, Decimal(rng.randint(0, 8)) / 100)
            for _ in range(2000)]
    df = spark.createDataFrame(rows, "extended_price decimal(12,2), quantity bigint, "
                                     "discount_percentage decimal(12,2), tax_rate decimal(12,2)")
    got = {(r.extended_price, r.quantity, r.discount_percentage, r.tax_rate):
           (r.base_price, r.discounted_price, r.discounted_item_sales_amount,
            r.item_discount_amount, r.item_tax_amount, r.net_item_sales_amount)
           for r in price_lines(df).collect()}
    for price, qty, disc, tax in rows:
        base = money(price / qty) if qty else None
        discounted = money(base * (1 - disc)) if base is not None else None
        discount_amount = money(-price * disc)
        tax_amount = money((price + discount_amount) * tax)
        expected = (base, discounted, money(price * (1 - disc)), discount_amount, tax_amount,
                    money(price + discount_amount + tax_amount))
        assert got[(price, qty, disc, tax)] == expected


def random_events(rng, n, start, days, ids):
    return [(start + dt.timedelta(days=rng.randrange(days)),
             rng.choice(ids + [None])) for _ in range(n)]


@pytest.mark.parametrize("seed", [11, 12])
def test_rolling_distinct_matches_naive_scan(spark, seed):
    rng = random.Random(seed)
    start = dt.date(2024, 1, 20)
    events = random_events(rng, 300, start, 120, list(range(1, 25)))
    df = spark.createDataFrame(events, "day date, id bigint")
    spine_days = [dt.date(2024, 2, 1) + dt.timedelta(days=i) for i in range(150)]
    spine = spark.createDataFrame([(d,) for d in spine_days], "date_day date")
    windows = {"week": (lambda d: F.date_add(d, 6), lambda d: d - dt.timedelta(days=7)),
               "month": (month_window_last_day, lambda d: add_months(d, -1))}
    for last_day, lower in windows.values():
        got = {r.date_day: r.n for r in rolling_distinct(df, "day", "id", spine, "date_day",
                                                         last_day, "n").collect()}
        expected = {}
        for d in spine_days:
            inside = [i for day, i in events if lower(d) < day <= d]
            if inside:
                expected[d] = len({i for i in inside if i is not None})
        assert got == expected


@pytest.mark.parametrize("seed", [21, 22])
def test_trailing_twelve_months_matches_naive_sum(spark, seed):
    rng = random.Random(seed)
    start = dt.date(2022, 12, 1)
    rows = [(rng.choice(["a", "b", None]), start + dt.timedelta(days=rng.randrange(600)),
             Decimal(rng.randint(1, 99999)) / 100) for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, day date, v decimal(12,2)")
    daily = df.groupBy("g", "day").agg(F.sum("v").alias("v"), F.count(F.lit(1)).alias("n"))
    spine_days = [dt.date(2023, 2, 1) + dt.timedelta(days=i) for i in range(700)]
    spine = spark.createDataFrame([(d,) for d in spine_days], "date_day date")
    got = {(r.g, r.date_day): r.v for r in trailing_sums(
        daily, "day", ["v", "n"], spine, "date_day", months_lower(12), ["g"]).collect()
        if r.n > 0}
    expected = {}
    for g in ("a", "b", None):
        for d in spine_days:
            inside = [v for gg, day, v in rows if gg == g and add_months(d, -12) < day <= d]
            if inside:
                expected[(g, d)] = sum(inside)
    assert got == expected
