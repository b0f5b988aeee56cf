"""Data-quality checks of the tick, staged, bar and mart tables, and reconciliations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.config import ACCEPTED_SIDES, DEFAULT_AS_OF, FIVE_MINUTES, MINUTE, STAGED_COLUMNS, TICK_COLUMNS
from ticktape.functions.numeric import clean, sum_or_zero
from ticktape.functions.time import floor_to
from ticktape.operators import quality as q
from ticktape.operators.bars import BAR_COLUMNS, MART_COLUMNS
from ticktape.plans.common import as_of_micros
from ticktape.plans.market import minute_bars, vwap_mart
from ticktape.plans.monitoring import distinct_partials
from ticktape.sources.tables import read_partials, read_ticks, table_path

# Columns of the tick table that must never be NULL.
TICK_NOT_NULL = [c for c in TICK_COLUMNS if c not in ("product_id", "side")]
STAGED_NOT_NULL = [new for old, new in STAGED_COLUMNS if old not in ("product_id", "side")]

# Volume differences at or above this are reported by the reconciliations.
VOLUME_TOLERANCE = 0.0001


def check_not_null_job(spark: SparkSession, tables_dir: str, column: str = "price") -> DataFrame:
    """Tick rows whose ``column`` is NULL, all columns unchanged."""
    if column not in TICK_COLUMNS:
        raise ValueError(f"unknown tick column {column!r}")
    return q.not_null_violations(read_ticks(spark, table_path(tables_dir, "ticker")), column)


def check_unique_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequence numbers and trade ids that occur in more than one tick row."""
    return q.repeated_values(read_ticks(spark, table_path(tables_dir, "ticker")), ["sequence", "trade_id"])


def check_accepted_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side values outside buy and sell, compared exactly, with counts."""
    return q.unaccepted_values(read_ticks(spark, table_path(tables_dir, "ticker")), "side", ACCEPTED_SIDES)


def _tick_checks(df: DataFrame, relation: str, not_null: list[str], unique: list[str]) -> list[DataFrame]:
    return [
        q.null_and_accepted_counts(df, relation, not_null, "side", ACCEPTED_SIDES),
        q.unique_counts(df, relation, unique),
    ]


def _as_staged(checks: DataFrame) -> DataFrame:
    """Check results of the tick table restated for staged trades, which hold the
    same rows with ``sequence`` and ``time`` renamed."""
    renamed = F.create_map(*[x for old, new in STAGED_COLUMNS if old != new for x in (F.lit(old), F.lit(new))])
    return checks.select(
        F.lit("staged_trades").alias("relation"),
        F.coalesce(F.element_at(renamed, F.col("column")), F.col("column")).alias("column"),
        "check", "failures",
    )


def column_checks(ticks: DataFrame, staged: DataFrame | None, bars: DataFrame, maintained: DataFrame,
                  mart: DataFrame) -> DataFrame:
    """All 47 column checks: (relation, column, check, failures).

    With ``staged`` None, staged trades are taken to be the tick rows renamed
    (as ``staged_trades`` builds them): their checks are the tick table's,
    restated under the staged names, which saves a pass over the ticks.
    """
    tick_parts = _tick_checks(ticks, "ticker", TICK_NOT_NULL, ["sequence", "trade_id"])
    if staged is None:
        staged_parts = [_as_staged(p) for p in tick_parts]
    else:
        staged_parts = _tick_checks(staged, "staged_trades", STAGED_NOT_NULL, ["sequence_id", "trade_id"])
    parts = [
        *tick_parts,
        *staged_parts,
        q.null_counts(bars, "minute_bars", ["minute", *BAR_COLUMNS]),
        q.null_counts(maintained, "minute_bars_maintained", ["minute", *BAR_COLUMNS]),
        q.null_counts(mart, "vwap_5_minute", ["minute", *MART_COLUMNS]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    from ticktape.streaming.rollups import maintained_minute_bars_batch

    us = as_of_micros(as_of)
    path = table_path(tables_dir, "ticker")
    ticks = read_ticks(spark, path)
    return column_checks(
        ticks,
        None,
        minute_bars(ticks),
        maintained_minute_bars_batch(ticks),
        vwap_mart(read_ticks(spark, path, until_us=us), us),
    )


# Reconciliations -----------------------------------------------------------------

def reconcile_mart(mart: DataFrame, ticks: DataFrame, as_of_us: int) -> DataFrame:
    """Mart buckets whose trade count or volume disagree with control totals.

    Control totals per bucket count every row (any size) and sum last_size,
    so buckets holding zero-size or NULL-size ticks are reported. Only mart
    buckets are looked at. ``ticks`` must exclude rows after ``as_of``.
    """
    control = ticks.groupBy(floor_to("time", FIVE_MINUTES).alias("minute")).agg(
        F.coalesce(F.sum("last_size"), F.lit(0.0)).alias("control_volume"),
        F.count(F.lit(1)).alias("control_trades"),
    )
    joined = mart.select("minute", "total_volume", "num_trades").join(control, "minute", "left")
    joined = joined.select(
        "minute", "total_volume", "num_trades",
        F.coalesce("control_volume", F.lit(0.0)).alias("control_volume"),
        F.coalesce("control_trades", F.lit(0)).cast("long").alias("control_trades"),
    )
    return joined.where(_disagree("num_trades", "control_trades", "total_volume", "control_volume"))


def _disagree(trades_a, trades_b, volume_a, volume_b):
    return (F.col(trades_a) != F.col(trades_b)) | (F.abs(F.col(volume_a) - F.col(volume_b)) >= VOLUME_TOLERANCE)


def reconcile_vwap(ticks: DataFrame, as_of_us: int) -> DataFrame:
    """``reconcile_mart`` for a mart built from the same ticks."""
    return reconcile_mart(vwap_mart(ticks, as_of_us), ticks, as_of_us)


def reconcile_vwap_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    us = as_of_micros(as_of)
    return reconcile_vwap(read_ticks(spark, table_path(tables_dir, "ticker"), until_us=us), us)


def reconcile_rollup(partials: DataFrame, ticks: DataFrame) -> DataFrame:
    """Minutes where the stored rollup and bars recomputed from ticks disagree.

    Both sides are stacked and summed per minute in one aggregation, so a
    minute missing on one side takes 0 and 0 there without an outer join.
    """
    rollup = distinct_partials(partials).select(
        "minute", F.col("total_volume").alias("_rv"), F.col("num_trades").alias("_rt")
    )
    tick_rows = ticks.select(floor_to("time", MINUTE).alias("minute"), clean("last_size").alias("_ts"))
    both = rollup.unionByName(tick_rows, allowMissingColumns=True).groupBy("minute").agg(
        sum_or_zero(F.col("_rv")).alias("rollup_volume"),
        F.coalesce(F.sum("_rt"), F.lit(0)).cast("long").alias("rollup_trades"),
        sum_or_zero(F.col("_ts")).alias("tick_volume"),
        F.count_if(F.col("_ts") > 0).alias("tick_trades"),
    )
    return both.where(_disagree("rollup_trades", "tick_trades", "rollup_volume", "tick_volume"))


def reconcile_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile_rollup(
        read_partials(spark, table_path(tables_dir, "minute_partials")),
        read_ticks(spark, table_path(tables_dir, "ticker")),
    )

