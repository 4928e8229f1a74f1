"""Money rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.types import DecimalType

MONEY_TYPE = DecimalType(16, 3)


def money(col: Column) -> Column:
    """Round to three decimals as ``decimal(16,3)``; ties round away from zero."""
    return col.cast(MONEY_TYPE)
