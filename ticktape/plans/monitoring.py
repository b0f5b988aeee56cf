"""Feed monitoring: ingestion rate, liveness alerts and outages.

The alert semantics follow a dashboard alert that, at evaluation time T,
counts ticks with T - 60 s < time <= T and fires when there are none. A
history of such evaluations is a count per *ceiling* minute of the tick time,
so every report here is one grouped aggregation, gap-filled on a spine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.config import DEFAULT_AS_OF, MINUTE
from ticktape.functions.numeric import clean
from ticktape.functions.time import ceil_to, floor_micros, floor_to, micros_literal
from ticktape.operators.bars import fill_aggregate
from ticktape.operators.gaps import consecutive_gaps
from ticktape.operators.spine import time_spine
from ticktape.plans.common import as_of_micros, lazy_min_micros, minute_from_index, minute_index
from ticktape.sources.tables import read_partials, read_ticks, table_path

_US = 1_000_000
_DAY_MINUTES = 1440


def _state(n):
    return F.when(n < 1, F.lit("firing")).otherwise(F.lit("normal"))


def _products(ticks: DataFrame) -> DataFrame:
    return ticks.select("product_id").distinct()


# Ingestion rate -------------------------------------------------------------

def ingestion_rate(ticks: DataFrame, as_of_us: int, by_product: bool = False) -> DataFrame:
    """Ticks with last_size > 0 per minute, 0 in gaps, from the first tick's minute
    up to but not including the current minute. ``ticks`` must already exclude
    rows after ``as_of``."""
    spark = ticks.sparkSession
    hi = floor_micros(as_of_us, MINUTE)
    lo = lazy_min_micros(ticks, F.col("time"), MINUTE)
    keys = ["minute", "product_id"] if by_product else ["minute"]
    spine = time_spine(spark, lo, F.lit(hi), MINUTE, "minute", _products(ticks) if by_product else None)
    rows = ticks.where(F.col("time") < micros_literal(hi)).select(
        floor_to("time", MINUTE).alias("minute"), *(["product_id"] if by_product else []),
        clean("last_size").alias("_size"),
    )
    return fill_aggregate(rows, spine, keys, [F.count_if(F.col("_size") > 0).alias("num_rows")]).select(
        *keys, "num_rows"
    )


def ingestion_rate_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    us = as_of_micros(as_of)
    return ingestion_rate(read_ticks(spark, table_path(tables_dir, "ticker"), until_us=us), us)


def ingestion_rate_by_product_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    us = as_of_micros(as_of)
    return ingestion_rate(read_ticks(spark, table_path(tables_dir, "ticker"), until_us=us), us, by_product=True)


# Liveness --------------------------------------------------------------------

def liveness(ticks: DataFrame, as_of_us: int) -> DataFrame:
    """One row: n = ticks with as_of - 60 s < time <= as_of, and the alert state."""
    recent = ticks.where(
        (F.col("time") > micros_literal(as_of_us - MINUTE * _US)) & (F.col("time") <= micros_literal(as_of_us))
    )
    return recent.agg(F.count(F.lit(1)).alias("n")).select("n", _state(F.col("n")).alias("state"))


def liveness_alert_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    us = as_of_micros(as_of)
    # Only the last minute is read: the bound reaches the scan and partition filter.
    ticks = read_ticks(spark, table_path(tables_dir, "ticker"), since_us=us - MINUTE * _US, until_us=us)
    return liveness(ticks, us)


def liveness_by_product(ticks: DataFrame, as_of_us: int) -> DataFrame:
    """Per product of the remaining rows: ticks in the last minute and the state."""
    in_window = F.col("time") > micros_literal(as_of_us - MINUTE * _US)
    return ticks.groupBy("product_id").agg(F.count_if(in_window).alias("n")).select(
        "product_id", "n", _state(F.col("n")).alias("state")
    )


def liveness_by_product_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    us = as_of_micros(as_of)
    return liveness_by_product(read_ticks(spark, table_path(tables_dir, "ticker"), until_us=us), us)


# Alert history -----------------------------------------------------------------

def alert_timeline(ticks: DataFrame, as_of_us: int) -> DataFrame:
    """The alert evaluated at every whole minute T from the first minute boundary
    at or after the earliest tick through as_of floored to the minute."""
    spark = ticks.sparkSession
    last = floor_micros(as_of_us, MINUTE)
    lo = lazy_min_micros(ticks, ceil_to("time", MINUTE))
    spine = time_spine(spark, lo, F.lit(last + MINUTE * _US), MINUTE, "eval_time")
    rows = ticks.select(ceil_to("time", MINUTE).alias("eval_time"), F.lit(1).alias("_one")).where(
        F.col("eval_time") <= micros_literal(last)
    )
    counted = fill_aggregate(rows, spine, ["eval_time"], [F.count("_one").alias("n")])
    return counted.select("eval_time", "n", _state(F.col("n")).alias("state"))


def alert_timeline_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    us = as_of_micros(as_of)
    return alert_timeline(read_ticks(spark, table_path(tables_dir, "ticker"), until_us=us), us)


def alert_transitions(ticks: DataFrame, as_of_us: int) -> DataFrame:
    """Evaluation times where the alert state changes, plus the first one.

    The alert is normal exactly at the ceiling minutes of ticks. Between two
    consecutive such minutes a and b with b - a > 1 minute it fires at a + 1
    and recovers at b, so transitions are the gaps of that minute set, closed
    by a sentinel one minute after the last evaluation.
    """
    spark = ticks.sparkSession
    last = floor_micros(as_of_us, MINUTE) // (MINUTE * _US)
    normal = ticks.select(minute_index(ceil_to("time", MINUTE)).alias("m")).where(F.col("m") <= last)
    sentinel = spark.range(1).select(F.lit(last + 1).cast("long").alias("m"))
    gaps = consecutive_gaps(normal.unionByName(sentinel), [], "m", min_step=1, width=_DAY_MINUTES * 16)
    first = normal.agg(F.min("m").alias("m")).where(F.col("m").isNotNull()).select("m", F.lit("normal").alias("state"))
    fires = gaps.select((F.col("prev") + 1).alias("m"), F.lit("firing").alias("state"))
    recovers = gaps.where(F.col("next") <= last).select(F.col("next").alias("m"), F.lit("normal").alias("state"))
    return first.unionByName(fires).unionByName(recovers).select(
        minute_from_index(F.col("m")).alias("eval_time"), "state"
    )


def alert_transitions_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    us = as_of_micros(as_of)
    return alert_transitions(read_ticks(spark, table_path(tables_dir, "ticker"), until_us=us), us)


def feed_outages(ticks: DataFrame, as_of_us: int, min_minutes: int = 2) -> DataFrame:
    """Maximal runs of at least ``min_minutes`` spine minutes without any tick.

    Runs are the gaps between consecutive active minutes; the current minute
    closes the last run. The first spine minute always holds a tick.
    """
    spark = ticks.sparkSession
    hi = floor_micros(as_of_us, MINUTE)
    active = ticks.where(F.col("time") < micros_literal(hi)).select(minute_index(F.col("time")).alias("m"))
    sentinel = spark.range(1).select(F.lit(hi // (MINUTE * _US)).cast("long").alias("m"))
    gaps = consecutive_gaps(active.unionByName(sentinel), [], "m", min_step=max(int(min_minutes), 1),
                            width=_DAY_MINUTES * 16)
    return gaps.select(
        minute_from_index(F.col("prev") + 1).alias("outage_start"),
        minute_from_index(F.col("next")).alias("outage_end"),
        (F.col("next") - F.col("prev") - 1).alias("minutes"),
    )


def feed_outages_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, min_minutes: int = 2) -> DataFrame:
    us = as_of_micros(as_of)
    return feed_outages(read_ticks(spark, table_path(tables_dir, "ticker"), until_us=us), us, min_minutes)


# Rollup-based ingestion rate ---------------------------------------------------

def distinct_partials(partials: DataFrame) -> DataFrame:
    """Partial rollup rows with whole-row repeats (retried writes) counted once.

    The de-duplication is an aggregation that drops repeats map-side before
    its shuffle, so no number of copies of one row crowds a task.
    """
    return partials.dropDuplicates()


def ingestion_rate_from_rollup(partials: DataFrame, as_of_us: int) -> DataFrame:
    """Per-minute positive-size trade counts read from the rollup, 0 in gaps."""
    spark = partials.sparkSession
    hi = floor_micros(as_of_us, MINUTE)
    lo = lazy_min_micros(partials, F.col("minute"))
    spine = time_spine(spark, lo, F.lit(hi), MINUTE, "minute")
    rows = distinct_partials(partials).where(F.col("minute") < micros_literal(hi)).select("minute", "num_trades")
    return fill_aggregate(rows, spine, ["minute"], [F.coalesce(F.sum("num_trades"), F.lit(0)).cast("long").alias("num_trades")])


def ingestion_rate_rollup_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ingestion_rate_from_rollup(read_partials(spark, table_path(tables_dir, "minute_partials")), as_of_micros(as_of))


def trade_id_gaps(ticks: DataFrame) -> DataFrame:
    """Missing trade ids per product: consecutive distinct ids more than one apart."""
    gaps = consecutive_gaps(ticks, ["product_id"], "trade_id", min_step=1)
    return gaps.select(
        "product_id",
        F.col("prev").alias("prev_trade_id"),
        F.col("next").alias("next_trade_id"),
        (F.col("next") - F.col("prev") - 1).alias("missing"),
    )


def trade_id_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_id_gaps(read_ticks(spark, table_path(tables_dir, "ticker")))


def sequence_gaps(messages: DataFrame) -> DataFrame:
    """Message numbers that a product's feed skipped, and when the feed resumed after them.

    Messages that came late or more than once leave no gap; those without a
    product or a number are ignored.
    """
    numbered = messages.where(F.col("product_id").isNotNull())
    gaps = consecutive_gaps(numbered, ["product_id"], "sequence", first="received_at")
    return gaps.select(
        "product_id",
        F.col("prev").alias("prev_sequence"),
        F.col("next").alias("next_sequence"),
        (F.col("next") - F.col("prev") - 1).alias("missing"),
        F.col("received_at").alias("resumed_at"),
    )


def sequence_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequence_gaps(spark.read.parquet(table_path(tables_dir, "feed_messages")))

