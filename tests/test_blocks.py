"""Single steps and stored tables, on small tick tables with results written by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from ticktape.config import FRAME_SCHEMA, TICK_SCHEMA
from ticktape.plans import blocks

AS_OF = "2026-03-10 12:02:30"


def _tick(time, size=1.0, price=10.0, sequence=1):
    at = dt.datetime.fromisoformat(f"2026-03-{time}").replace(tzinfo=dt.timezone.utc)
    return (sequence, sequence, price, size, at, "AB-CD", "buy", *[1.0] * 9)


@pytest.fixture
def tables(spark, tmp_path):
    """Writes tick rows as the table of a new folder."""
    def write(rows, frames=()):
        spark.createDataFrame(rows, TICK_SCHEMA).write.parquet(f"{tmp_path}/ticker.parquet")
        spark.createDataFrame(frames, FRAME_SCHEMA).write.parquet(f"{tmp_path}/feed_frames.parquet")
        return str(tmp_path)
    return write


def _texts(df):
    return sorted(tuple(str(v) for v in row) for row in df.collect())


def test_valid_trades_have_a_size_and_a_price(spark, tables):
    nan = float("nan")
    bad = [(0.0, 1.0), (1.0, 0.0), (None, 1.0), (1.0, None), (nan, 1.0), (1.0, nan), (-1.0, 1.0)]
    rows = [_tick("10 10:00:00", 2.0, 3.0, 1)] + [_tick("10 10:00:00", s, p, 2) for s, p in bad]
    assert [r.sequence for r in blocks.valid_trades_job(spark, tables(rows)).collect()] == [1]


def test_trailing_ticks_and_components(spark, tables):
    rows = [_tick("09 12:04:59", sequence=1), _tick("09 12:05:00", 2.0, 5.0, 2), _tick("10 12:02:30", 1.0, 7.0, 3),
            _tick("10 12:00:00", 3.0, 1.0, 4), _tick("10 12:01:00", 0.0, 1.0, 5), _tick("10 12:02:31", sequence=6)]
    folder = tables(rows)
    assert sorted(r.sequence for r in blocks.trailing_ticks_job(spark, folder, AS_OF).collect()) == [2, 3, 4, 5]
    assert _texts(blocks.vwap_components_job(spark, folder, AS_OF)) == [
        ("2026-03-09 12:05:00", "10.0", "2.0"), ("2026-03-10 12:00:00", "10.0", "4.0")]


def test_buckets_spine_and_bounds(spark, tables):
    folder = tables([_tick("10 11:49:59"), _tick("10 11:58:01", sequence=2)])
    assert _texts(blocks.bucketed_ticks_job(spark, folder)) == [
        ("1", "2026-03-10 11:49:59", "2026-03-10 11:49:00", "2026-03-10 11:45:00"),
        ("2", "2026-03-10 11:58:01", "2026-03-10 11:58:00", "2026-03-10 11:55:00")]
    assert _texts(blocks.five_minute_spine_job(spark, folder, AS_OF)) == [
        (f"2026-03-10 {t}:00",) for t in ("11:45", "11:50", "11:55", "12:00")]
    assert _texts(blocks.time_bounds_job(spark, folder)) == [("2026-03-10 11:49:59", "2026-03-10 11:58:01", "2")]
