"""Bars: per-bucket traded volume, notional and positive-size trade count.

NULL and NaN count as missing: they add nothing to a sum and are not > 0.
Repeated rows count each time. Aggregations are decomposable, so Spark sums
map-side before the shuffle and a hot bucket or product never reaches one task
as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktape.functions.numeric import clean, ratio_or_zero, sum_or_zero
from ticktape.functions.time import floor_to

BAR_COLUMNS = ["total_volume", "total_volume_price", "num_trades"]
MART_COLUMNS = ["total_volume", "total_volume_price", "vwap", "num_trades"]


def bar_aggs(size: str = "last_size", price: str = "price") -> list[Column]:
    s = clean(size)
    p = clean(price)
    return [
        sum_or_zero(s).alias("total_volume"),
        sum_or_zero(s * p).alias("total_volume_price"),
        F.count_if(s > 0).alias("num_trades"),
    ]


def resum_aggs() -> list[Column]:
    """Sums of already summed bars, e.g. minute bars to 5-minute bars or partial rows."""
    return [
        sum_or_zero(F.col("total_volume")).alias("total_volume"),
        sum_or_zero(F.col("total_volume_price")).alias("total_volume_price"),
        F.coalesce(F.sum("num_trades"), F.lit(0)).cast("long").alias("num_trades"),
    ]


def bucketed(ticks: DataFrame, seconds: int, name: str = "minute", time_col: str = "time") -> DataFrame:
    return ticks.withColumn(name, floor_to(time_col, seconds))


def bars(ticks: DataFrame, seconds: int = 60, by: Sequence[str] = (), name: str = "minute") -> DataFrame:
    """One row per (bucket, *by) holding at least one tick."""
    return bucketed(ticks, seconds, name).groupBy(*by, name).agg(*bar_aggs())


def fill_aggregate(rows: DataFrame, spine: DataFrame, keys: Sequence[str], aggs: list[Column]) -> DataFrame:
    """Aggregates ``rows`` onto exactly the keys of ``spine``, empty keys included.

    Spine rows are appended, marked and with NULL measures, before one grouped
    aggregation, so gap filling costs no join: every spine key appears once,
    with the aggregate of its rows or the aggregate of nothing, and groups
    without a spine row are dropped. Limiting ``rows`` to the spine's range
    beforehand only saves work.
    """
    marked = spine.select(*keys, F.lit(True).alias("_spine"))
    return (
        rows.unionByName(marked, allowMissingColumns=True)
        .groupBy(*keys).agg(*aggs, F.max("_spine").alias("_spine"))
        .where(F.col("_spine"))
        .drop("_spine")
    )


def with_vwap(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds ``vwap`` = notional / volume when volume > 0, else 0, in mart column order."""
    return df.select(
        *keys,
        "total_volume",
        "total_volume_price",
        ratio_or_zero(F.col("total_volume_price"), F.col("total_volume")).alias("vwap"),
        "num_trades",
    )
