"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def time_bucket(timestamp: Column | str, width_micros: int) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the epoch."""
    epoch_micros = F.unix_micros(timestamp)
    width = F.lit(width_micros).cast("long")
    return F.call_function("div", epoch_micros - F.pmod(epoch_micros, width), width)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, _MICROS_PER_DAY).cast("int"))
