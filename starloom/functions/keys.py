"""Hashed surrogate keys and whole-row JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text hashed in place of a null value, so that a null part differs from an empty string.
NULL_PLACEHOLDER = "_surrogate_key_null_"


def _as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols) -> Column:
    """32-character lower-case hex MD5 of the values as text, joined by ``-``.

    Whole numbers hash as their decimal digits, so (1, 1) gives
    ``ea66c06c1e1c05fa9f1aa39d98dc5bc1`` and (1, 11) differs from (11, 1).
    """
    parts = [F.coalesce(_as_column(c).cast("string"), F.lit(NULL_PLACEHOLDER)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def packed_key(column) -> Column:
    """A text key in half the space if it is lower-case hex, as surrogate keys are; for grouping.

    Different keys stay different; ``unpacked_key`` gives the text back.
    """
    text = _as_column(column)
    is_hex = F.coalesce(F.lower(F.hex(F.unhex(text))) == text, F.lit(False))
    return F.struct(F.when(is_hex, F.unhex(text)).alias("hex"), F.when(~is_hex, text).alias("text"))


def unpacked_key(packed: str) -> Column:
    """The text of a ``packed_key`` column."""
    return F.coalesce(F.lower(F.hex(F.col(f"{packed}.hex"))), F.col(f"{packed}.text"))


def same_within(left: Column, right: Column) -> Column:
    """Whether two values agree (two nulls do), for joins of tables that are split by another column.

    Spark would deal both tables out anew by every column compared with ``==``. It checks this
    condition on the rows that meet by the other column, which should be few per value.
    """
    return F.coalesce((left <= right) & (left >= right), left.isNull() & right.isNull())


def row_to_json(*cols) -> Column:
    """The row, or the given columns, as one JSON object that keeps null fields."""
    inner = F.struct(*[_as_column(c) for c in cols]) if cols else F.struct("*")
    return F.to_json(inner, {"ignoreNullFields": "false"})
