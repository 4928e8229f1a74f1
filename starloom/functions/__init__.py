"""Reusable column expressions: keys, money rounding, code decoders and value bands."""

from starloom.functions.keys import packed_key, row_to_json, same_within, surrogate_key, unpacked_key
from starloom.functions.money import money
from starloom.functions.codes import (
    is_high_priority_order, is_return, line_status_label, order_priority_label,
    order_status_label, return_flag_label,
)
from starloom.functions.bands import (
    customer_balance_segment, customer_tier, high_value_flag, low_value_flag,
    mid_value_flag, stock_status, supplier_balance_band,
)

__all__ = [
    "packed_key", "row_to_json", "same_within", "surrogate_key", "unpacked_key", "money",
    "is_high_priority_order", "is_return",
    "line_status_label", "order_priority_label", "order_status_label", "return_flag_label",
    "customer_balance_segment", "customer_tier", "high_value_flag", "low_value_flag",
    "mid_value_flag", "stock_status", "supplier_balance_band",
]
