"""Decoders of order and line status codes. Codes match exactly: case and spaces matter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order status codes and their labels; any other code, null included, is 'unknown'.
ORDER_STATUS_LABELS = {"O": "open", "F": "fulfilled"}
# Order priority codes and their labels; any other code gives null.
ORDER_PRIORITY_LABELS = {"1-URGENT": "P0", "2-HIGH": "P1", "3-MEDIUM": "P2", "5-LOW": "P4"}
# Priority codes that mark an order as high priority.
HIGH_PRIORITY_CODES = ("1-URGENT", "2-HIGH")
# Line return flags and their labels; any other flag, null included, is 'unknown'.
RETURN_FLAG_LABELS = {"R": "returned", "A": "accepted"}
# Line status codes and their labels; any other code gives null.
LINE_STATUS_LABELS = {"P": "returned", "F": "billed", "O": "shipped"}


def _decode(col: Column, labels: dict[str, str], otherwise=None) -> Column:
    expr = None
    for code, label in labels.items():
        expr = (F.when(col == code, label) if expr is None else expr.when(col == code, label))
    return expr.otherwise(F.lit(otherwise).cast("string"))


def order_status_label(col: Column) -> Column:
    return _decode(col, ORDER_STATUS_LABELS, "unknown")


def order_priority_label(col: Column) -> Column:
    return _decode(col, ORDER_PRIORITY_LABELS)


def is_high_priority_order(col: Column) -> Column:
    """True for urgent and high codes, null for a null code, false otherwise."""
    return col.isin(*HIGH_PRIORITY_CODES)


def return_flag_label(col: Column) -> Column:
    return _decode(col, RETURN_FLAG_LABELS, "unknown")


def is_return(label: Column) -> Column:
    """A line counts as returned unless its decoded flag is 'accepted'."""
    return label != F.lit("accepted")


def line_status_label(col: Column) -> Column:
    return _decode(col, LINE_STATUS_LABELS)
