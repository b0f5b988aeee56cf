"""Building blocks run alone over the stored tables.

Each function applies one step of the larger reports to the whole of a table,
so the step can be inspected, tested and timed on its own: decoding, typing,
staging, filters, buckets, spines, partial sums and bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.config import DEFAULT_AS_OF, FIVE_MINUTES, MINUTE
from ticktape.functions.numeric import clean, sum_or_zero
from ticktape.functions.time import floor_micros, floor_to, micros_literal
from ticktape.operators.bars import resum_aggs
from ticktape.operators.decode import decode_frames, good_ticks
from ticktape.operators.spine import time_spine
from ticktape.plans.common import as_of_micros, lazy_first_bucket
from ticktape.plans.feed import frames_job_input
from ticktape.plans.models import staged_trades
from ticktape.plans.monitoring import distinct_partials
from ticktape.sources.tables import read_partials, read_ticks, table_path

_US = 1_000_000
_DAY_US = 86_400 * _US


def ticks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored tick table with its fixed schema."""
    return read_ticks(spark, table_path(tables_dir, "ticker"))


def decoded_frames_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed frame with its typed tick fields and a rejection reason (NULL when good)."""
    return decode_frames(frames_job_input(spark, tables_dir))


def typed_ticks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good frames as typed ticks, absent fields defaulted, with frame number and arrival."""
    return good_ticks(decode_frames(frames_job_input(spark, tables_dir)), extra=["frame_no", "received_at"])


def staged_trades_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged trades as a projection of the tick table, without storing them."""
    return staged_trades(ticks_job(spark, tables_dir))


def valid_trades_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks with a positive size and a positive price (NULL and NaN invalid)."""
    return ticks_job(spark, tables_dir).where((clean("last_size") > 0) & (clean("price") > 0))


def trailing_ticks_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ticks whose 5-minute bucket starts within the 24 hours before as_of."""
    us = as_of_micros(as_of)
    ticks = read_ticks(spark, table_path(tables_dir, "ticker"), since_us=us - _DAY_US, until_us=us)
    return ticks.where(floor_to("time", FIVE_MINUTES) >= micros_literal(us - _DAY_US))


def bucketed_ticks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tick with the start of its UTC minute and 5-minute bucket."""
    return ticks_job(spark, tables_dir).select(
        "sequence", "time", floor_to("time", MINUTE).alias("minute"), floor_to("time", FIVE_MINUTES).alias("five_minute")
    )


def five_minute_spine_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The 5-minute buckets holding a minute of the minute spine."""
    us = as_of_micros(as_of)
    ticks = read_ticks(spark, table_path(tables_dir, "ticker"), until_us=us)
    hi = floor_micros(us, MINUTE)
    return time_spine(spark, lazy_first_bucket(ticks, F.col("time"), hi, FIVE_MINUTES), F.lit(hi), FIVE_MINUTES, "minute")


def trades_per_minute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive-size ticks per minute that holds any tick; sparse, no gap filling."""
    return ticks_job(spark, tables_dir).groupBy(floor_to("time", MINUTE).alias("minute")).agg(
        F.count_if(clean("last_size") > 0).alias("num_trades")
    )


def vwap_components_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per trailing 5-minute bucket with valid trades: sum of price x size and sum of size."""
    size, price = clean("last_size"), clean("price")
    valid = trailing_ticks_job(spark, tables_dir, as_of).where((size > 0) & (price > 0))
    return valid.groupBy(floor_to("time", FIVE_MINUTES).alias("period")).agg(
        sum_or_zero(size * price).alias("volume_price"), sum_or_zero(size).alias("total_volume")
    )


def merged_partials_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rollup's value per minute: its partial rows summed, retried writes once."""
    partials = distinct_partials(read_partials(spark, table_path(tables_dir, "minute_partials")))
    return partials.groupBy("minute").agg(*resum_aggs())


def time_bounds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: earliest and latest tick time and the number of ticks."""
    return ticks_job(spark, tables_dir).agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time"), F.count(F.lit(1)).alias("ticks")
    )
