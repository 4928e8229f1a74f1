"""Value bands: customer tiers and flags, stock status and balance bands.

The rules are kept as the business wrote them, gaps included: the first matching rule wins,
and a value no rule matches gets null (tiers) or 'N' (flags).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def customer_tier(value: Column) -> Column:
    """Spending tier of a lifetime value; rules are tried in this order."""
    return (F.when(value <= 200000, "tier1")
            .when(value > 2000000, "tier2")
            .when(value.between(1000000, 1999999), "tier3")
            .when(value.between(0, 999999), "tier4"))


def _flag(cond: Column) -> Column:
    return F.when(cond, "Y").otherwise("N")


def high_value_flag(value: Column) -> Column:
    return _flag(value > 3000000)


def mid_value_flag(value: Column) -> Column:
    return _flag(value.between(1000000, 2999999))


def low_value_flag(value: Column) -> Column:
    return _flag(value.between(0, 999999))


def stock_status(quantity: Column) -> Column:
    """Stock level of an offer; a null quantity falls into the last band."""
    return (F.when(quantity == 0, "Out of Stock")
            .when(quantity < 100, "Low Stock")
            .when(quantity < 500, "Normal Stock")
            .otherwise("High Stock"))


def customer_balance_segment(balance: Column) -> Column:
    """Customer account balance segment; a null balance falls into the last band."""
    return (F.when(balance < 0, "Bad Debt")
            .when(balance < 2500, "Low")
            .when(balance < 7500, "Medium")
            .otherwise("High"))


def supplier_balance_band(balance: Column) -> Column:
    """Supplier account balance band; a null balance falls into the last band."""
    return (F.when(balance < 0, "Negative Balance")
            .when(balance < 5000, "Low")
            .when(balance < 15000, "Medium")
            .otherwise("High"))
