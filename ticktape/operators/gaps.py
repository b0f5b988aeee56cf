"""Gaps between consecutive values of an integer sequence, per key.

Finding the next value after each value is a sort per key. A plain window per
key would send a key's whole history to one task, and one product may carry a
third of all ticks. Values are therefore cut into fixed-width ranges: the
window runs per (key, range), so no task holds more than ``width`` distinct
values, and a second, much smaller window over per-range minima and maxima
joins neighbouring ranges.

The number of ranges per key is at most the key's value span over
``width``; for the unkeyed case (minute series) that is a handful of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_gaps(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    min_step: int = 1,
    width: int = 1 << 16,
    first: str | None = None,
) -> DataFrame:
    """Rows (*keys, prev, next) for consecutive distinct values with next - prev > min_step.

    NULL values are ignored; repeated values count once. With ``first``, the
    smallest value of that column among the rows of ``next`` is added.
    """
    keys = list(keys)
    v = F.col(value).cast("long")
    # De-duplication collapses repeated values map-side, so even a value copied into
    # a third of all rows reaches the shuffle once per task.
    carried = [first] if first else []
    d = df.where(v.isNotNull()).select(*keys, v.alias("_v"), *carried).withColumn("_r", F.expr(f"_v div {int(width)}"))
    d = d.groupBy(*keys, "_v", "_r").agg(F.min(first).alias(first)) if first else d.distinct()
    within = Window.partitionBy(*keys, "_r").orderBy("_v")
    inner = (
        d.withColumn("_prev", F.lag("_v").over(within))
        .where(F.col("_v") - F.col("_prev") > min_step)
        .select(*keys, F.col("_prev").alias("prev"), F.col("_v").alias("next"), *carried)
    )
    ranges = d.groupBy(*keys, "_r").agg(
        F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), *[F.min_by(c, "_v").alias(c) for c in carried])
    across = Window.partitionBy(*keys).orderBy("_r")
    outer = (
        ranges.withColumn("_prev", F.lag("_hi").over(across))
        .where(F.col("_lo") - F.col("_prev") > min_step)
        .select(*keys, F.col("_prev").alias("prev"), F.col("_lo").alias("next"), *carried)
    )
    return inner.unionByName(outer)
