"""Helpers shared by the plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktape.functions.time import epoch_micros, parse_instant

_US = 1_000_000


def as_of_micros(as_of) -> int:
    """``as_of`` as epoch microseconds; accepts a string, a datetime or an int."""
    return as_of if isinstance(as_of, int) else parse_instant(as_of)


def lazy_min_micros(df: DataFrame, ts: Column, floor_seconds: int | None = None) -> Column:
    """Smallest value of a timestamp expression as a scalar subquery (epoch micros),
    optionally floored to a bucket of ``floor_seconds``.

    Spark evaluates it once, when the plan that uses it runs; nothing is
    collected to the Python process. Flooring is monotonic, so it is applied
    to the minimum rather than to every row.
    """
    lo = F.min(epoch_micros(ts))
    if floor_seconds:
        lo = lo - F.pmod(lo, F.lit(floor_seconds * _US))
    return df.select(lo.alias("_lo")).scalar()


def lazy_range_micros(df: DataFrame, ts: Column, floor_seconds: int) -> tuple[Column, Column]:
    """Smallest and largest value of a timestamp, floored to ``floor_seconds``, from
    one scalar subquery (one scan)."""
    lo, hi = F.min(epoch_micros(ts)), F.max(epoch_micros(ts))
    step = F.lit(floor_seconds * _US)
    both = df.select(F.struct((lo - F.pmod(lo, step)).alias("lo"), (hi - F.pmod(hi, step)).alias("hi"))).scalar()
    return both["lo"], both["hi"]


def minute_index(ts: Column) -> Column:
    """Whole minutes since the epoch, for gap detection on minute series."""
    return F.floor(epoch_micros(ts) / F.lit(60 * _US)).cast("long")


def minute_from_index(idx: Column) -> Column:
    return F.timestamp_micros(idx * F.lit(60 * _US))


def lazy_first_bucket(df: DataFrame, ts: Column, hi_us: int, bucket_seconds: int) -> Column:
    """Start of the bucket of the earliest minute of ``ts``, as a scalar subquery;
    NULL when that minute is not before ``hi_us`` (the minute spine is empty)."""
    first = F.min(epoch_micros(ts))
    minute = first - F.pmod(first, F.lit(60 * _US))
    start = minute - F.pmod(minute, F.lit(bucket_seconds * _US))
    return df.select(F.when(minute < F.lit(hi_us), start).alias("_lo")).scalar()
