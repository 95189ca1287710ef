"""Calendar parts of timestamp_ntz values, free of session time zones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_hour(ts: Column) -> Column:
    """Start of the clock hour, computed on the wall clock (no zone applied)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def hour_number(ts: Column) -> Column:
    """Clock hours since 1970 on the wall clock (no zone applied)."""
    return F.unix_date(F.to_date(ts)).cast("long") * 24 + F.hour(ts)


def week_end(ts: Column) -> Column:
    """Sunday 00:00 that labels the Monday-to-Sunday week holding ``ts``."""
    day = F.to_date(ts)
    # dayofweek: Sunday = 1, Monday = 2, ..., Saturday = 7.
    days_to_sunday = F.pmod(F.lit(8) - F.dayofweek(day), F.lit(7))
    return F.date_add(day, days_to_sunday.cast("int")).cast("timestamp_ntz")
