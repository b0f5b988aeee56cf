"""Time arithmetic on epoch microseconds, independent of the session time zone.

Buckets are aligned to the Unix epoch in UTC, so a 5-minute bucket starts at
a multiple of 300 seconds whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_US = 1_000_000


def parse_instant(value: str | dt.datetime | None) -> int:
    """Epoch microseconds of an instant; naive values and strings are UTC.

    ``None`` means the current wall-clock time.
    """
    if value is None:
        value = dt.datetime.now(dt.timezone.utc)
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * _US + delta.microseconds


def epoch_micros(col: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def ts_from_micros(us: Column) -> Column:
    return F.timestamp_micros(us)


def micros_literal(us: int) -> Column:
    """A timestamp literal; Catalyst folds it, so it reaches the Parquet scan."""
    return F.timestamp_micros(F.lit(us))


def floor_to(col: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that holds ``col``."""
    us = epoch_micros(col)
    return F.timestamp_micros(us - F.pmod(us, F.lit(seconds * _US)))


def ceil_to(col: Column | str, seconds: int) -> Column:
    """Smallest bucket boundary at or after ``col``."""
    us = epoch_micros(col)
    return F.timestamp_micros(us + F.pmod(-us, F.lit(seconds * _US)))


def floor_micros(us: int, seconds: int) -> int:
    return us - us % (seconds * _US)



def utc_date(col: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    us = epoch_micros(col)
    day = F.lit(86400 * _US)
    # The dividend is an exact multiple of a day, so the quotient is exact.
    return F.date_from_unix_date(((us - F.pmod(us, day)) / day).cast("int"))
