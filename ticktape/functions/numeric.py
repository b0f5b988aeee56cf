"""NaN-aware measures.

Spark sums propagate NaN and order NaN above every number, so ``NaN > 0`` is
true. Tick measures treat NaN as missing, like NULL: it adds nothing to a sum
and is not positive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean(col: Column | str) -> Column:
    """The value, or NULL where it is NULL or NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def sum_or_zero(col: Column) -> Column:
    """Sum that is 0 rather than NULL when nothing was added."""
    return F.coalesce(F.sum(col), F.lit(0.0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` when the denominator is positive, else 0."""
    return F.when(denominator > 0, numerator / denominator).otherwise(F.lit(0.0))
