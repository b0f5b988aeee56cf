"""Checks that watch the running feed: repeated ids and silent products.

Both keep what they know in a folder under ``root``, written per batch, so a
batch that is tried again replaces its own rows and a restarted stream goes on
where it stopped. Frames must arrive in order: repeats by frame number, silence
by time of receipt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticktape.config import DEFAULT_AS_OF
from ticktape.functions.time import epoch_micros, micros_literal, ts_from_micros
from ticktape.operators.decode import decode_frames, good_ticks
from ticktape.plans.common import as_of_micros
from ticktape.sources import storage
from ticktape.streaming.jobs import _drain, _start, frame_stream


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows below a folder, none where it is missing."""
    if not storage.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


# Repeated ids ------------------------------------------------------------------------

#: Neighbouring ids share a folder: 65,536 to a range, and ranges dealt over so many folders.
_RANGE_BITS, _FOLDERS = 16, 1024


class SeenIds:
    """Where each sequence number and trade id was first seen.

    Ids grow with time, so a batch's ids fall into few ranges, and only the
    folders of those ranges are listed and read, however long the history is.
    """

    SEEN = "column string, value long, first_frame_no long, batch_id long, folder int"
    REPEATS = "frame_no long, column string, value long, first_frame_no long"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _before(self, folders: set[int], batch_id: int) -> DataFrame:
        """What earlier batches left in these folders."""
        root = f"{self.root}/seen"
        wanted = {f"folder={f}" for f in folders}
        paths = [f"{root}/{name}" for name in storage.list_dirs(self.spark, root) if name in wanted]
        if not paths:
            return self.spark.createDataFrame([], self.SEEN)
        return self.spark.read.schema(self.SEEN).option("basePath", root).parquet(*paths).where(F.col("batch_id") < batch_id)

    def write_batch(self, frames: DataFrame, batch_id: int) -> None:
        """Stores the batch's repeats, then its new ids."""
        storage.state_root(self.spark)
        ids = (good_ticks(decode_frames(frames), extra=["frame_no"])
               .select("frame_no", F.expr("stack(2, 'sequence', sequence, 'trade_id', trade_id) as (column, value)"))
               .withColumn("folder", F.pmod(F.shiftright("value", _RANGE_BITS), F.lit(_FOLDERS)).cast("int")).checkpoint())
        folders = {row.folder for row in ids.select("folder").distinct().collect()}
        before = self._before(folders, batch_id).select("column", "value", F.col("first_frame_no").alias("earlier"))
        values = (ids.groupBy("column", "value", "folder").agg(F.min("frame_no").alias("here"), F.max("frame_no").alias("last"))
                  .join(before, ["column", "value"], "left").withColumn("first_frame_no", F.least("earlier", "here")))
        again = values.where(F.col("last") > F.col("first_frame_no")).select("column", "value", "first_frame_no")
        repeats = ids.join(again, ["column", "value"]).where(F.col("frame_no") > F.col("first_frame_no"))
        (repeats.select("frame_no", "column", "value", "first_frame_no").distinct()
         .write.mode("overwrite").parquet(f"{self.root}/repeats/batch_id={int(batch_id)}"))
        (values.where(F.col("earlier").isNull()).select("column", "value", "first_frame_no", F.lit(int(batch_id)).alias("batch_id"), "folder")
         .hint("rebalance", "folder").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("folder", "batch_id").parquet(f"{self.root}/seen"))

    def repeats(self) -> DataFrame:
        """One row per good frame and column whose value an earlier good frame had."""
        return _read(self.spark, f"{self.root}/repeats", self.REPEATS)


def start_repeated_ids(frames: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Reports repeated sequence numbers and trade ids in the batch that brings them."""
    return _start(frames.writeStream.foreachBatch(SeenIds(frames.sparkSession, root).write_batch), checkpoint, trigger)


def repeated_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = storage.new_state_dir(spark, "repeated_ids")
    _drain(start_repeated_ids(frame_stream(spark, tables_dir), f"{root}/ids", f"{root}/checkpoint"))
    return SeenIds(spark, f"{root}/ids").repeats()


# Silent products -----------------------------------------------------------------------

_MINUTE_US = 60_000_000


def _stretches(spans: DataFrame, *keys: str) -> DataFrame:
    """Joins spans of the same keys that overlap or touch."""
    ordered = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    apart = spans.withColumn("apart", F.when(F.col("start") <= reached, 0).otherwise(1))
    return (apart.withColumn("stretch", F.sum("apart").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "stretch").agg(F.min("heard").alias("heard"), F.min("start").alias("start"), F.max("end").alias("end"))
            .drop("stretch"))


class SilenceWatch:
    """Alerts for products without a fresh tick.

    A tick keeps its product alive from its receipt (or its own time, if later)
    until a minute after its own time. The clock is the latest receipt of any
    frame, so each batch fires for all products whose minute has run out,
    whether or not they are in it. Times are kept in microseconds.
    """

    ALIVE = "product_id string, heard long, start long, end long, clock long"
    ALERTS = "product_id string, fired_at timestamp, recovered_at timestamp"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _alive(self, before: int | None = None) -> tuple[DataFrame, int | None]:
        """Stretches in which products were alive, as the newest batch (before the given one) left them, and its clock."""
        names = [n for n in storage.list_dirs(self.spark, f"{self.root}/alive") if storage.exists(self.spark, f"{self.root}/alive/{n}/_SUCCESS")]
        done = [b for b in (int(n.split("=")[1]) for n in names) if before is None or b < before]
        if not done:
            return self.spark.createDataFrame([], self.ALIVE), None
        alive = _read(self.spark, f"{self.root}/alive/batch_id={max(done)}", self.ALIVE)
        return alive, alive.agg(F.max("clock")).first()[0]

    def _store_alerts(self, alive: DataFrame, since: int | None, clock: int, name: str) -> None:
        """Writes what changed from ``since`` until just before ``clock``."""
        following = F.lead("start").over(Window.partitionBy("product_id").orderBy("start"))
        silent = alive.select("product_id", F.col("end").alias("fired"), following.alias("next")).where(F.col("fired") < clock)
        silent = silent.withColumn("recovered", F.when(F.col("next") < clock, F.col("next")))
        if since is not None:
            silent = silent.where((F.col("fired") >= since) | (F.col("recovered") >= since))
        (silent.select("product_id", ts_from_micros(F.col("fired")).alias("fired_at"), ts_from_micros(F.col("recovered")).alias("recovered_at"))
         .write.mode("overwrite").parquet(f"{self.root}/alerts/{name}"))

    def write_batch(self, frames: DataFrame, batch_id: int) -> None:
        storage.state_root(self.spark)
        known, since = self._alive(batch_id)
        latest = frames.agg(F.max(epoch_micros("received_at"))).first()[0]
        if latest is None:
            return
        clock = latest if since is None else max(latest, since)
        heard, said = epoch_micros("received_at"), epoch_micros("time")
        ticks = good_ticks(decode_frames(frames.where("received_at IS NOT NULL")), extra=["received_at"]).select(
            "product_id", heard.alias("heard"), F.greatest(heard, said).alias("start"), (said + _MINUTE_US).alias("end"))
        # Joined per minute first, so that no task holds all ticks of a busy product.
        spans = _stretches(ticks.withColumn("fresh", F.col("start") < F.col("end")).withColumn("minute", F.floor(F.col("start") / _MINUTE_US)),
                           "product_id", "minute", "fresh").checkpoint()
        # Only what the clock can still change is needed: the last stretch that ended before it, and later ones.
        following = F.lead("end").over(Window.partitionBy("product_id").orderBy("start"))
        open_ones = known.withColumn("next", following).where("next IS NULL OR next >= clock").select("product_id", "heard", "start", "end")
        # A product is watched from its first receipt on, even if that tick was too old to keep it alive.
        new = (spans.groupBy("product_id").agg(F.min("heard").alias("heard")).join(known, "product_id", "left_anti")
               .select("product_id", "heard", F.col("heard").alias("start"), F.col("heard").alias("end")))
        alive = _stretches(spans.where("fresh").select("product_id", "heard", "start", "end").union(open_ones).union(new), "product_id")
        path = f"{self.root}/alive/batch_id={int(batch_id)}"
        alive.withColumn("clock", F.lit(clock).cast("long")).write.mode("overwrite").parquet(path)
        self._store_alerts(_read(self.spark, path, self.ALIVE), since, clock, f"batch_id={int(batch_id)}")

    def settle(self, until_us: int) -> None:
        """Fires and clears everything up to an instant, given that all frames received until then are in."""
        alive, since = self._alive()
        self._store_alerts(alive, since, until_us + 1, "settled")

    def alerts(self) -> DataFrame:
        """One row per product and silent period; recovered_at is NULL while it lasts."""
        return (_read(self.spark, f"{self.root}/alerts", self.ALERTS).groupBy("product_id", "fired_at")
                .agg(F.max("recovered_at").alias("recovered_at")))


def with_clock(frames: DataFrame, delay_seconds: int = 5) -> DataFrame:
    """Adds a row without text every second, received ``delay_seconds`` ago.

    They move the clock of ``start_silence_alerts`` when the whole feed is
    silent. The delay is the longest that frames take to land.
    """
    seconds = frames.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).load()
    received = F.col("timestamp") - F.make_dt_interval(secs=F.lit(delay_seconds))
    return frames.unionByName(seconds.select(received.alias("received_at")), allowMissingColumns=True)


def start_silence_alerts(frames: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Writes an alert when a product goes silent and another row when it is heard again."""
    return _start(frames.writeStream.foreachBatch(SilenceWatch(frames.sparkSession, root).write_batch), checkpoint, trigger)


def silence_alerts_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Alerts of the frames received until ``as_of``, which must be given or past."""
    us = as_of_micros(as_of)
    root = storage.new_state_dir(spark, "silence_alerts")
    frames = frame_stream(spark, tables_dir).where(F.col("received_at") <= micros_literal(us))
    _drain(start_silence_alerts(frames, f"{root}/silence", f"{root}/checkpoint"))
    watch = SilenceWatch(spark, f"{root}/silence")
    watch.settle(us)
    return watch.alerts()
