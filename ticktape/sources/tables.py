"""Reading the stored tables in batch and as streams.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
A dataset may be a single file or a folder; a tick table written by this
library is partitioned by ``trade_date`` and readers that bound time also bound
that column, so Spark lists only the dates they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticktape.config import FRAME_SCHEMA, PARTIAL_SCHEMA, SUBSCRIPTION_SCHEMA, TICK_SCHEMA
from ticktape.functions.time import micros_literal
from ticktape.sources.storage import hadoop_path, is_file

_DAY_US = 86_400_000_000


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_ticks(
    spark: SparkSession,
    path: str,
    since_us: int | None = None,
    until_us: int | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Tick rows, optionally limited to ``since_us <= time <= until_us``.

    Pass ``schema`` for a partitioned table that may be empty: it then has no
    file to take the schema from.

    The bounds go to the scan twice: as Parquet row-group filters on ``time``
    and, for a date-partitioned table, as a partition filter on ``trade_date``.
    """
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    if "trade_date" in df.columns:
        if since_us is not None:
            df = df.where(F.col("trade_date") >= F.date_from_unix_date(F.lit(since_us // _DAY_US)))
        if until_us is not None:
            df = df.where(F.col("trade_date") <= F.date_from_unix_date(F.lit(until_us // _DAY_US)))
    if since_us is not None:
        df = df.where(F.col("time") >= micros_literal(since_us))
    if until_us is not None:
        df = df.where(F.col("time") <= micros_literal(until_us))
    return df.select([F.col(f.name).cast(f.dataType) for f in TICK_SCHEMA.fields])


def read_frames(spark: SparkSession, path: str) -> DataFrame:
    """Landed feed frames: frame_no, received_at, landed_file, value."""
    return spark.read.parquet(path).select([f.name for f in FRAME_SCHEMA.fields])


def read_partials(spark: SparkSession, path: str) -> DataFrame:
    """Partial per-minute rollup rows as written by incremental batches."""
    return spark.read.parquet(path).select([f.name for f in PARTIAL_SCHEMA.fields])


def read_subscriptions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select([f.name for f in SUBSCRIPTION_SCHEMA.fields])


def stream_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming read of a Parquet dataset that picks up new files as they land.

    A batch takes files up to a number or up to a total size in bytes, not both.

    A path naming one file streams that file from its folder, through a file
    name filter, since the file source watches folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if is_file(spark, path):
        p = hadoop_path(spark, path)
        reader = reader.option("pathGlobFilter", p.getName())
        path = p.getParent().toString()
    return reader.parquet(path)


def landed_text(spark: SparkSession, folder: str, streaming: bool = False,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Frames from landing files holding one message per line, in batch or as a stream.

    Columns: ``value`` (the line), ``landed_file`` and ``received_at`` (the
    file's modification time), both from Spark's file metadata. Files are
    found in sub-folders too, so a ``landing/<date>/`` layout needs no
    partition columns. Text files carry no arrival number.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(
        "value",
        F.col("_metadata.file_path").alias("landed_file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    )
