"""Batch load of landed frame files into the typed tick table.

Uses the same decoding as the streaming ingest, so both produce the same rows.
The tick table, the quarantine and the list of loaded files are published
together (see ``sources.catalog``): a load that fails half-way changes nothing
and is simply redone, and a second run over the same files adds nothing. Every
frame is decoded once and written once, to the side it belongs to.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticktape.config import TICK_COLUMNS, TICK_SCHEMA
from ticktape.operators.decode import REFUSED, by_outcome, decode_frames
from ticktape.sources import storage
from ticktape.sources.catalog import Build, Catalog
from ticktape.sources.tables import read_frames, table_path

_IDS = [T.StructField("frame_no", T.LongType()), T.StructField("landed_file", T.StringType())]
_TICKS = T.StructType([*_IDS, *TICK_SCHEMA.fields, T.StructField("trade_date", T.DateType())])
_REFUSED_FRAMES = T.StructType([*_IDS, T.StructField("value", T.StringType()), T.StructField("reason", T.StringType())])


def load_frames(frames: DataFrame, root: str, strict: bool = False) -> int | None:
    """Loads the frames of files not loaded yet; returns the number of the new state, None when there was nothing new.

    With ``strict``, a single bad frame fails the load as a whole instead of
    going to the quarantine, and readers keep what they had.
    """
    catalog = Catalog(frames.sparkSession, root)
    if "files" in catalog.tables():
        frames = frames.join(catalog.read("files"), "landed_file", "left_anti")
    if frames.isEmpty():
        return None
    build = catalog.start()
    ticks, held = _write(build, by_outcome(decode_frames(frames), strict), append=True)
    files = ticks.select("landed_file").union(held.select("landed_file")).distinct()
    build.write_rows("files", files)
    build.place("files", "files", files.schema, append=True)
    return build.publish()


def _write(build: Build, frames: DataFrame, append: bool) -> tuple[DataFrame, DataFrame]:
    """Adds the accepted frames to the tick table and the others to the quarantine, or replaces it by them."""
    build.write_rows("frames", frames, partition_by=("accepted", "trade_date"))
    return (build.place("ticks", "frames", _TICKS, "accepted=true", append=True),
            build.place("quarantine", "frames", _REFUSED_FRAMES, "accepted=false", append=append))


def reload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Moves the frames whose only fault is an unknown key from the quarantine to the tick table; returns their ticks.

    For use after the feed added a field. The unknown keys are dropped. Both
    tables change together, so that a run that breaks off moves nothing, and a
    second run finds nothing to move.
    """
    catalog = Catalog(spark, root)
    decoded = decode_frames(catalog.read("quarantine").drop("reason"))
    known = decoded.withColumn("reason", F.when(F.col("reason") != "unknown key", F.col("reason")))
    build = catalog.start()
    ticks, _ = _write(build, by_outcome(known), append=False)
    build.publish()
    return ticks.select("frame_no", *TICK_COLUMNS)


def loaded_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Ticks of every completed load."""
    catalog = Catalog(spark, root)
    return (catalog.read("ticks") if "ticks" in catalog.tables() else spark.createDataFrame([], TICK_SCHEMA)).select(*TICK_COLUMNS)


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    """Rejected frames of every completed load, with the reason."""
    return Catalog(spark, root).read("quarantine")


def ingest_landed_frames_job(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    root = table_dir or storage.new_state_dir(spark, "landed")
    load_frames(read_frames(spark, table_path(tables_dir, "feed_frames")), root)
    return loaded_ticks(spark, root)


def ingest_ticks_strict_job(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Loads all landed frames or none: whether it did, the frame that prevented it, and the ticks that readers see then."""
    root = table_dir or storage.new_state_dir(spark, "strict")
    refused = None
    try:
        load_frames(read_frames(spark, table_path(tables_dir, "feed_frames")), root, strict=True)
    except PySparkException as error:
        if REFUSED not in str(error):
            raise
        refused = str(error).split(REFUSED, 1)[1].split(")")[0] + ")"
    return loaded_ticks(spark, root).agg(F.count("*").alias("ticks")).select(
        F.lit(refused is None).alias("loaded"), F.lit(refused).cast("string").alias("refused"), "ticks")


def reload_quarantine_job(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Loads all landed frames, then recovers those with unknown keys."""
    root = table_dir or storage.new_state_dir(spark, "reload")
    load_frames(read_frames(spark, table_path(tables_dir, "feed_frames")), root)
    return reload_quarantine(spark, root)
