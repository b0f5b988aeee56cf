"""Reports over landed feed frames: rejects, audits, arrival and lateness.

Every report decodes frames with the same expressions as the tick ingest, so
"good" means the same thing everywhere.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.config import CHANNEL_TYPES, DEFAULT_AS_OF, FIVE_MINUTES, HOUR, MINUTE
from ticktape.functions.frames import is_json
from ticktape.functions.numeric import ratio_or_zero
from ticktape.functions.time import epoch_micros, floor_to, micros_literal
from ticktape.operators.bars import fill_aggregate
from ticktape.operators.decode import decode_frames, frame_kinds, good_ticks, rejected
from ticktape.operators.spine import time_spine
from ticktape.plans.common import as_of_micros, lazy_range_micros
from ticktape.sources.tables import read_frames, read_subscriptions, table_path

_US = 1_000_000

# Percentile sketch accuracy: ranks within 1/10000 of the count, well inside 1%.
LAG_QUANTILE_ACCURACY = 10_000


def frames_job_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_frames(spark, table_path(tables_dir, "feed_frames"))


def lag_seconds() -> F.Column:
    """Arrival delay of a decoded tick, in seconds with microsecond precision."""
    return (epoch_micros("received_at") - epoch_micros("time")) / F.lit(float(_US))


def rejected_frames_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every frame the tick ingest refuses, with frame_no, text and a reason."""
    return rejected(decode_frames(frames_job_input(spark, tables_dir)))


def frame_quarantine_summary(frames: DataFrame) -> DataFrame:
    """Rejected frames per landing file and kind of fault, with the first frame to look up.

    Shows which collector or file needs attention. Each frame counts under the
    first fault that applies; repeated deliveries count each time.
    """
    reason = F.col("reason")
    fault = (
        F.when(reason == "not a json object", F.when(is_json(F.col("value")), "not_object").otherwise("not_json"))
        .when(reason == "no type", "no_type")
        .when(reason == "not a ticker", "not_ticker")
        .when(reason == "missing time", "no_time")
        .when(reason == "null field", "null_value")
        .when(reason == "unknown key", "unknown_key")
        .otherwise("bad_value")
    )
    refused = decode_frames(frames).where(reason.isNotNull()).select("landed_file", fault.alias("reason"), "frame_no")
    return refused.groupBy("landed_file", "reason").agg(
        F.count(F.lit(1)).alias("frames"), F.min("frame_no").alias("first_frame_no"))


def frame_quarantine_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frame_quarantine_summary(frames_job_input(spark, tables_dir))


def frame_ticks(frames: DataFrame, as_of_us: int | None = None) -> DataFrame:
    """Ticks of the good frames, repeated deliveries kept; optionally up to as_of."""
    ticks = good_ticks(decode_frames(frames))
    if as_of_us is not None:
        ticks = ticks.where(F.col("time") <= micros_literal(as_of_us))
    return ticks


def ingest_file_audit(frames: DataFrame) -> DataFrame:
    """Per landed file: frames, accepted ticks, rejected frames, arrival range."""
    decoded = decode_frames(frames)
    return (
        decoded.groupBy("landed_file").agg(
            F.count(F.lit(1)).alias("frames"),
            F.count_if(F.col("reason").isNull()).alias("accepted"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .select(
            "landed_file", "frames", "accepted", (F.col("frames") - F.col("accepted")).alias("rejected"),
            "first_received", "last_received",
        )
    )


def ingest_file_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_file_audit(frames_job_input(spark, tables_dir))


def frame_arrival_rate(frames: DataFrame) -> DataFrame:
    """Frames received per minute of arrival, and those that are ticker messages,
    from the first arrival minute through the last, 0 where silent."""
    spark = frames.sparkSession
    lo, last = lazy_range_micros(frames, F.col("received_at"), MINUTE)
    hi = last + F.lit(MINUTE * _US)
    spine = time_spine(spark, lo, hi, MINUTE, "minute")
    rows = frame_kinds(frames).select(
        floor_to("received_at", MINUTE).alias("minute"), F.lit(1).alias("_one"),
        F.when(F.col("kind") == "ticker", F.lit(1)).alias("_ticker"),
    )
    return fill_aggregate(rows, spine, ["minute"], [
        F.count("_one").alias("frames"), F.count("_ticker").alias("ticker_frames"),
    ])


def frame_arrival_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frame_arrival_rate(frames_job_input(spark, tables_dir))


def late_frames(frames: DataFrame, threshold_seconds: float = 60.0) -> DataFrame:
    """Good ticker frames that arrived more than ``threshold_seconds`` after their trade time."""
    ticks = good_ticks(decode_frames(frames), extra=["frame_no", "received_at"])
    return ticks.select(
        "frame_no", "product_id", F.col("time").alias("event_time"), "received_at",
        lag_seconds().alias("lag_seconds"),
    ).where(F.col("lag_seconds") > F.lit(float(threshold_seconds)))


def late_frames_job(spark: SparkSession, tables_dir: str, threshold_seconds: float = 60.0) -> DataFrame:
    return late_frames(frames_job_input(spark, tables_dir), threshold_seconds)


def redelivered_frames(frames: DataFrame) -> DataFrame:
    """Frame texts delivered more than once, compared byte for byte."""
    return (
        frames.groupBy("value").agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("frame_no").alias("first_frame_no"),
            F.max("frame_no").alias("last_frame_no"),
        )
        .where(F.col("deliveries") > 1)
    )


def redelivered_frames_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return redelivered_frames(frames_job_input(spark, tables_dir))


def frame_type_counts(frames: DataFrame) -> DataFrame:
    """Frames per hour of arrival and message kind (type, no_type, not_object, not_json)."""
    return (
        frame_kinds(frames)
        .groupBy(floor_to("received_at", HOUR).alias("hour"), "kind")
        .agg(F.count(F.lit(1)).alias("frames"))
    )


def frame_type_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frame_type_counts(frames_job_input(spark, tables_dir))


def arrival_lag_quantiles(frames: DataFrame) -> DataFrame:
    """Per hour of arrival: good frames, and approximate median and 99th-percentile lag.

    ``percentile_approx`` is a mergeable sketch, so a busy hour is summarised
    map-side instead of being gathered into one task.
    """
    ticks = good_ticks(decode_frames(frames), extra=["received_at"])
    q = F.percentile_approx(lag_seconds(), [0.5, 0.99], LAG_QUANTILE_ACCURACY)
    return (
        ticks.groupBy(floor_to("received_at", HOUR).alias("hour"))
        .agg(F.count(F.lit(1)).alias("frames"), q.alias("_q"))
        .select("hour", "frames", F.col("_q")[0].alias("p50_lag"), F.col("_q")[1].alias("p99_lag"))
    )


def arrival_lag_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrival_lag_quantiles(frames_job_input(spark, tables_dir))


def subscribed_types(subscriptions: DataFrame) -> DataFrame:
    """(type, product_id) pairs the subscription list admits."""
    mapping = F.create_map(*[x for ch, types in CHANNEL_TYPES.items()
                             for x in (F.lit(ch), F.array(*[F.lit(t) for t in types]))])
    return subscriptions.select(
        F.explode(F.element_at(mapping, F.col("channel"))).alias("type"), "product_id"
    ).distinct()


def subscription_filter(frames: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Frames of subscribed channels and products, matched exactly, repeats kept.

    The subscription list is a small dimension, broadcast once a count proves
    it small; otherwise adaptive execution splits a hot product's frames.
    """
    typed = frame_kinds(frames, with_product=True).select(
        "frame_no", F.col("kind").alias("type"), F.col("product").alias("product_id"), "value",
    ).where(F.col("product_id").isNotNull())
    return typed.join(subscribed_types(subscriptions), ["type", "product_id"], "left_semi").select(
        "frame_no", "type", "product_id", "value"
    )


def subscription_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subscription_filter(
        frames_job_input(spark, tables_dir),
        read_subscriptions(spark, table_path(tables_dir, "feed_subscriptions")),
    )


# Reports straight from the frame archive ---------------------------------------

def vwap_5_minute_from_archive_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The 5-minute VWAP mart computed from good frames, for feeds kept only as text."""
    from ticktape.plans.market import vwap_mart

    us = as_of_micros(as_of)
    return vwap_mart(frame_ticks(frames_job_input(spark, tables_dir), us), us)


def ingestion_rate_from_archive_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per-minute ingestion rate of trade time computed from good frames."""
    from ticktape.plans.monitoring import ingestion_rate

    us = as_of_micros(as_of)
    return ingestion_rate(frame_ticks(frames_job_input(spark, tables_dir), us), us)


def vwap_revisions(frames: DataFrame, grace_seconds: int = 60) -> DataFrame:
    """5-minute VWAPs per product that late frames changed: as first published, and with all frames.

    A bucket is published ``grace_seconds`` after its end; frames received later
    are late. Every good frame counts, repeated deliveries each time. A VWAP is
    0 where nothing was traded.
    """
    published = F.unix_micros("minute") + F.lit((FIVE_MINUTES + grace_seconds) * _US)
    ticks = (good_ticks(decode_frames(frames), extra=["received_at"]).withColumn("minute", floor_to("time", FIVE_MINUTES))
             .select("product_id", "minute", (epoch_micros("received_at") > published).alias("late"), "last_size",
                     (F.col("price") * F.col("last_size")).alias("traded")))

    def vwap(of: Callable[[str], F.Column]) -> F.Column:
        return ratio_or_zero(F.coalesce(F.sum(of("traded")), F.lit(0.0)), F.coalesce(F.sum(of("last_size")), F.lit(0.0)))

    return ticks.groupBy("product_id", "minute").agg(
        F.count_if("late").alias("late_frames"), vwap(lambda c: F.when(~F.col("late"), F.col(c))).alias("published_vwap"),
        vwap(F.col).alias("final_vwap")).where(F.col("late_frames") > 0)


def vwap_revisions_job(spark: SparkSession, tables_dir: str, grace_seconds: int = 60) -> DataFrame:
    return vwap_revisions(frames_job_input(spark, tables_dir), grace_seconds)
