"""Time literals that carry no time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal from a wall-clock time (or a date at midnight).

    The literal is cast from ISO text, so neither the Python process's nor the session's
    time zone can shift it.
    """
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")
