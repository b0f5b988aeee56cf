"""Dense series of bucket starts (time spines) for gap filling.

A spine is generated in two levels: one row per day-sized chunk, then one row
per bucket inside each chunk, so no task ever builds an array longer than a
day of buckets. A single spine deals its chunks in turn to a fixed number of
rows, which Spark spreads over tasks without a shuffle. A spine per key
(product) spreads its chunks with a shuffle, since its size grows with the
number of keys. Bounds are Columns, so they may be literals or lazily evaluated
scalar subqueries over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.config import DAY

_US = 1_000_000
#: Rows that share the chunks of a single spine.
_LANES = 1024


def time_spine(
    spark: SparkSession,
    lo_us: Column,
    hi_us: Column,
    step_seconds: int,
    name: str,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Every instant ``lo, lo + step, ...`` below ``hi``, as timestamp column ``name``.

    ``lo_us`` and ``hi_us`` are epoch microseconds; ``lo_us`` must lie on a
    step boundary, ``hi_us`` need not. The spine is empty when ``lo >= hi`` or either bound is NULL.
    With ``keys``, every key row gets its own copy of the spine.
    """
    step = step_seconds * _US
    chunk = step * max(1, DAY // step_seconds)
    key_cols = list(keys.columns) if keys is not None else []
    base, lane, lanes = (keys, F.lit(0), 1) if keys is not None else (spark.range(_LANES), F.col("id"), _LANES)
    # Each bound is evaluated once into a column, then used as often as needed.
    first = lo_us.cast("long") + lane * F.lit(chunk).cast("long")
    bounds = base.select(*key_cols, first.alias("_lo"), hi_us.cast("long").alias("_hi"))
    lo, hi = F.col("_lo"), F.col("_hi")
    chunks = bounds.select(
        *key_cols,
        F.explode(F.when(lo < hi, F.sequence(lo, hi - 1, F.lit(chunk * lanes).cast("long")))).alias("_chunk"),
        hi,
    )
    if key_cols:
        chunks = chunks.repartition(*key_cols, "_chunk")
    # The last point of a chunk is the last step boundary below the chunk's end
    # or ``hi``, which need not lie on a step boundary itself.
    start = F.col("_chunk")
    limit = F.least(start + F.lit(chunk).cast("long"), F.col("_hi")) - 1
    last = limit - F.pmod(limit - start, F.lit(step).cast("long"))
    points = chunks.select(
        *key_cols, F.explode(F.sequence(start, last, F.lit(step).cast("long"))).alias("_m"),
    )
    return points.select(*key_cols, F.timestamp_micros(F.col("_m")).alias(name))


def literal_spine(spark: SparkSession, lo_us: int, hi_us: int, step_seconds: int, name: str,
                  keys: DataFrame | None = None) -> DataFrame:
    """A spine between known bounds."""
    return time_spine(spark, F.lit(lo_us), F.lit(hi_us), step_seconds, name, keys)
