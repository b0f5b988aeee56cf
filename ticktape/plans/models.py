"""Table builds: staged trades, minute spine, minute bars, the VWAP mart.

Each build replaces its table as a whole by writing it anew and publishing it
only when complete (see ``sources.catalog``), stored sorted by its time key:
range partitioning gives every file a disjoint, ordered time range, so Parquet
statistics let later time filters skip whole files. Unless told otherwise, all
builds share one catalogue in the cluster's shared folder.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.config import DEFAULT_AS_OF, FIVE_MINUTES, MINUTE, STAGED_COLUMNS, TICK_SCHEMA
from ticktape.functions.time import floor_micros, floor_to, micros_literal
from ticktape.operators.bars import bar_aggs, fill_aggregate, with_vwap
from ticktape.operators.decode import with_trade_date
from ticktape.operators.spine import time_spine
from ticktape.plans.candles import CANDLE_MINUTES, candles
from ticktape.plans.common import as_of_micros, lazy_min_micros
from ticktape.plans.market import minute_bars, vwap_mart
from ticktape.sources import storage
from ticktape.sources.catalog import Catalog
from ticktape.sources.tables import read_ticks, table_path

log = logging.getLogger(__name__)


def staged_trades(ticks: DataFrame) -> DataFrame:
    """The tick rows unchanged, ``sequence`` and ``time`` renamed, top of book reordered."""
    return ticks.select(*[F.col(old).alias(new) for old, new in STAGED_COLUMNS])


def minute_spine(ticks: DataFrame, as_of_us: int) -> DataFrame:
    """Every minute from the first tick's minute up to, not including, as_of's minute."""
    spark = ticks.sparkSession
    lo = lazy_min_micros(ticks, F.col("time"), MINUTE)
    hi = floor_micros(as_of_us, MINUTE)
    return time_spine(spark, lo, F.lit(hi), MINUTE, "minute").select(
        "minute", F.lit(0).cast("long").alias("num_trades")
    )


def _sorted(df: DataFrame, key: str) -> DataFrame:
    return df.repartitionByRange(key).sortWithinPartitions(key)


def model_catalog(spark: SparkSession, models_dir: str | None = None) -> Catalog:
    """The built tables as readers see them."""
    return Catalog(spark, models_dir or storage.lasting_dir(spark, "models"))


def _replace(df: DataFrame, models_dir: str | None, name: str, key: str) -> DataFrame:
    """Replaces one table, stored sorted by ``key``."""
    build = model_catalog(df.sparkSession, models_dir).start()
    stored = build.write(name, _sorted(df, key))
    build.publish()
    return stored


def build_staged_trades_job(spark: SparkSession, tables_dir: str, models_dir: str | None = None) -> DataFrame:
    staged = staged_trades(read_ticks(spark, table_path(tables_dir, "ticker")))
    return _replace(staged, models_dir, "staged_trades", "trade_time")


def build_minute_spine_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                           models_dir: str | None = None) -> DataFrame:
    us = as_of_micros(as_of)
    spine = minute_spine(read_ticks(spark, table_path(tables_dir, "ticker"), until_us=us), us)
    return _replace(spine, models_dir, "minute_spine", "minute")


def build_minute_bars_job(spark: SparkSession, tables_dir: str, models_dir: str | None = None) -> DataFrame:
    bars = minute_bars(read_ticks(spark, table_path(tables_dir, "ticker")))
    return _replace(bars, models_dir, "minute_bars", "minute")


def build_vwap_mart_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                        models_dir: str | None = None) -> DataFrame:
    us = as_of_micros(as_of)
    mart = vwap_mart(read_ticks(spark, table_path(tables_dir, "ticker"), until_us=us), us)
    return _replace(mart, models_dir, "vwap_5_minute", "minute")


def build_candles_job(spark: SparkSession, tables_dir: str, intervals: tuple[int, ...] = CANDLE_MINUTES,
                      models_dir: str | None = None) -> DataFrame:
    return _replace(candles(read_ticks(spark, table_path(tables_dir, "ticker")), intervals), models_dir, "candles", "start")


# One row per trade ----------------------------------------------------------------

def mark_repeats(ticks: DataFrame, place: list[str]) -> DataFrame:
    """Adds ``repeated``: false for one row of each trade (product_id, trade_id), true for all others.

    The row with the least sequence stays, of its copies the first by the
    columns ``place``, which tell all rows apart. The first row of a trade is
    found by an aggregation and joined back, so that a trade repeated in a
    large share of all rows neither meets in one task nor has to be sorted.
    """
    keys = ["product_id", "trade_id"]
    row = F.struct("sequence", *place)
    first = ticks.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.min(row).alias("_first"))
    same = F.col("product_id").eqNullSafe(F.col("_product_id")) & F.col("trade_id").eqNullSafe(F.col("_trade_id"))
    return ticks.join(first, same).withColumn("repeated", row != F.col("_first")).drop("_product_id", "_trade_id", "_first")


def build_unique_trades(spark: SparkSession, ticks_path: str, models_dir: str | None = None) -> DataFrame:
    """Stores every trade once as ``unique_trades`` and the surplus rows as ``duplicate_trades``; returns the former.

    Both tables come from one write and together hold all rows of the tick
    table. Values are not repaired.
    """
    ticks = spark.read.parquet(ticks_path).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in TICK_SCHEMA.fields],
        F.xxhash64("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    marked = mark_repeats(ticks, ["_file", "_row"]).select(*TICK_SCHEMA.names, "repeated")
    build = model_catalog(spark, models_dir).start()
    build.write_rows("trades", marked.hint("rebalance", "repeated"), partition_by=("repeated",))
    unique = build.place("unique_trades", "trades", TICK_SCHEMA, "repeated=false")
    build.place("duplicate_trades", "trades", TICK_SCHEMA, "repeated=true")
    build.publish()
    return unique


def build_unique_trades_job(spark: SparkSession, tables_dir: str, models_dir: str | None = None) -> DataFrame:
    return build_unique_trades(spark, table_path(tables_dir, "ticker"), models_dir)


def rewrite_tick_table(ticks: DataFrame, root: str) -> str:
    """Writes the ticks as a new version partitioned by UTC trade date and sorted
    within files by time, product and sequence; returns the version's path.

    Range partitioning on the sort key gives each task a contiguous slice of
    time, so a task writes one or two dates and files do not multiply.
    """
    keyed = with_trade_date(ticks)
    ordered = keyed.repartitionByRange("time", "product_id", "sequence").sortWithinPartitions(
        "trade_date", "time", "product_id", "sequence"
    )
    return storage.publish_version(ordered, root, partition_by=["trade_date"])


def rewrite_tick_table_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    root = out_dir or storage.new_state_dir(spark, "ticker")
    path = rewrite_tick_table(read_ticks(spark, table_path(tables_dir, "ticker")), root)
    return read_ticks(spark, path, schema=TICK_SCHEMA)


def build_all_models_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                         models_dir: str | None = None) -> DataFrame:
    """Rebuilds staged trades, minute spine, minute bars and the mart in dependency
    order, then runs every column check and the mart reconciliation against
    what was written. Readers see all tables change together at the end. Failures are logged and stored in a ``checks`` table,
    never raised, and do not undo the builds. Returns the stored mart."""
    from ticktape.plans.checks import column_checks, reconcile_mart
    from ticktape.streaming.rollups import maintained_minute_bars_batch

    us = as_of_micros(as_of)
    build = model_catalog(spark, models_dir).start()
    ticks = read_ticks(spark, table_path(tables_dir, "ticker"))
    staged = build.write("staged_trades", _sorted(staged_trades(ticks), "trade_time"))
    staged_ticks = staged.select(F.col("trade_time").alias("time"), "last_size", "price")
    remaining = staged_ticks.where(F.col("time") <= micros_literal(us))
    spine = build.write("minute_spine", _sorted(minute_spine(remaining, us), "minute"))
    bars = build.write("minute_bars", _sorted(minute_bars(staged_ticks), "minute"))
    mart = build.write("vwap_5_minute", _sorted(_mart_from_spine(remaining, spine, us), "minute"))

    checks = column_checks(ticks, staged, bars, maintained_minute_bars_batch(ticks), mart)
    recon = reconcile_mart(mart, remaining, us)
    report = checks.unionByName(
        recon.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit("vwap_5_minute").alias("relation"), F.lit("minute").alias("column"),
            F.lit("reconcile_vwap").alias("check"), F.col("failures").cast("long").alias("failures"),
        )
    )
    stored = build.write("checks", report.coalesce(1))
    build.publish()
    for row in stored.where(F.col("failures") > 0).collect():
        log.warning("check %s on %s.%s failed %d times", row["check"], row["relation"], row["column"], row["failures"])
    return mart


def model_status(catalog: Catalog) -> DataFrame:
    """Rows and time range of each built table, as readers see them now."""
    times = {"staged_trades": "trade_time", "minute_spine": "minute", "minute_bars": "minute", "vwap_5_minute": "minute"}
    rows = [catalog.read(name).agg(F.count("*").alias("n_rows"), F.min(time).alias("first_time"), F.max(time).alias("last_time"))
            .select(F.lit(name).alias("relation"), "n_rows", "first_time", "last_time") for name, time in times.items()]
    return reduce(DataFrame.unionByName, rows)


def built_model_status_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, models_dir: str | None = None) -> DataFrame:
    """Builds all models, then reports on them from storage."""
    build_all_models_job(spark, tables_dir, as_of, models_dir)
    return model_status(model_catalog(spark, models_dir))


def _mart_from_spine(ticks: DataFrame, spine: DataFrame, as_of_us: int) -> DataFrame:
    """The mart over the stored minute spine: buckets are those holding a spine minute."""
    hi = floor_micros(as_of_us, MINUTE)
    buckets = spine.select(floor_to("minute", FIVE_MINUTES).alias("minute")).distinct()
    rows = ticks.select(floor_to("time", FIVE_MINUTES).alias("minute"), "last_size", "price").where(
        F.col("minute") < micros_literal(hi)
    )
    return with_vwap(fill_aggregate(rows, buckets, ["minute"], bar_aggs()), ["minute"])
