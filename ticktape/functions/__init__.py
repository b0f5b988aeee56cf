"""Column expressions built only from Spark's built-in functions."""

from ticktape.functions.numeric import clean, ratio_or_zero, sum_or_zero
from ticktape.functions.time import (
    ceil_to,
    epoch_micros,
    floor_to,
    micros_literal,
    parse_instant,
    ts_from_micros,
    utc_date,
)

__all__ = [
    "ceil_to", "clean", "epoch_micros", "floor_to", "micros_literal", "parse_instant",
    "ratio_or_zero", "sum_or_zero", "ts_from_micros", "utc_date",
]
