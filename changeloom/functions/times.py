"""Calendar values from epoch times, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def utc_date(epoch_ms: Column) -> Column:
    """The UTC calendar date of an epoch-millisecond time."""
    return F.date_from_unix_date(F.floor(epoch_ms / DAY_MS).cast("int"))


def utc_hour(epoch_ms: Column) -> Column:
    """The instant that starts the UTC hour of an epoch-millisecond time."""
    return F.timestamp_millis(epoch_ms - F.pmod(epoch_ms, F.lit(HOUR_MS)))
