"""Edge cases on small hand-built tick tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ticktape.config import TICK_SCHEMA
from ticktape.functions.time import parse_instant
from ticktape.operators.gaps import consecutive_gaps
from ticktape.plans import monitoring

UTC = dt.timezone.utc


def _tick(t, price=100.0, size=1.0, product="AB-CD", trade_id=1, sequence=1, side="buy"):
    return (sequence, trade_id, price, size, t, product, side, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)


def _ticks(spark, rows, partitions=1):
    return spark.createDataFrame(rows, TICK_SCHEMA).repartition(partitions)


def _at(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


AS_OF = "2026-03-10 12:00:00"
AS_OF_US = parse_instant(AS_OF)


def test_current_minute_only_and_boundaries(spark):
    ticks = _ticks(spark, [_tick(_at("2026-03-10 11:59:10")), _tick(_at("2026-03-10 11:59:00"))])
    assert monitoring.ingestion_rate(ticks, parse_instant("2026-03-10 11:59:30")).count() == 0
    # A tick exactly 60 s before as_of is not counted; one after as_of is ignored.
    edge = _ticks(spark, [_tick(_at("2026-03-10 11:59:00")), _tick(_at("2026-03-10 12:00:01"))])
    ticks_upto = edge.where(F.col("time") <= F.lit(_at(AS_OF)))
    assert [tuple(r) for r in monitoring.liveness(ticks_upto, AS_OF_US).collect()] == [(0, "firing")]


@pytest.mark.parametrize("width", [1, 3, 64])
def test_gaps_across_ranges_with_a_hot_key(spark, width):
    rnd = random.Random(width)
    rows = []
    for key, n in (("hot", 3000), ("a", 50), ("b", 5), ("", 3)):
        ids = sorted(rnd.sample(range(10_000), n))
        rows += [(key, i) for i in ids] + [(key, ids[0])]
    df = spark.createDataFrame(rows, "k string, v long")
    got = sorted(tuple(r) for r in consecutive_gaps(df, ["k"], "v", 1, width=width).collect())
    want = []
    for key in {k for k, _ in rows}:
        vals = sorted({v for k, v in rows if k == key})
        want += [(key, a, b) for a, b in zip(vals, vals[1:]) if b - a > 1]
    assert got == sorted(want)
