"""Live checks equal brute force, however the frames are cut into batches."""

from __future__ import annotations

import datetime as dt
import json
import random
import time

import pytest

import frame_model
from ticktape.config import FRAME_SCHEMA
from ticktape.functions.time import parse_instant
from ticktape.sources.tables import read_frames, stream_table, table_path
from ticktape.streaming.live_checks import (
    SeenIds,
    SilenceWatch,
    repeated_ids_job,
    silence_alerts_job,
    start_repeated_ids,
    start_silence_alerts,
    with_clock,
)

START = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)
MINUTE = dt.timedelta(minutes=1)


def _frames(seed, n=120):
    """Made-up frames: late, early and repeated ticks of three products, ids missing or used again, and bad text."""
    rng, now, rows = random.Random(seed), START, []
    for number in range(n):
        now += dt.timedelta(seconds=rng.choice([0, 1, 7, 20, 60, 130]))
        tick = {"type": "ticker", "time": (now - dt.timedelta(seconds=rng.choice([0, 0, 3, 59, 60, 61, 300, -40, -200]))).isoformat(),
                "product_id": rng.choice("AAAB") + "-X", "sequence": rng.choice([number, number + (1 << 40), rng.randrange(30)])}
        if rng.random() < 0.7:
            tick["trade_id"] = number // 2 * 70_000
        text = "{" if rng.random() < 0.1 else json.dumps(tick)
        rows.append((number, now, "f", text) if rows == [] or rng.random() < 0.9 else (number, now, "f", rows[-1][3]))
    return [tuple(dict(zip(("frame_no", "received_at", "landed_file", "value"), r))[f.name] for f in FRAME_SCHEMA.fields) for r in rows]


def _good(rows):
    at = {f.name: i for i, f in enumerate(FRAME_SCHEMA.fields)}
    decoded = ((r[at["frame_no"]], r[at["received_at"]], frame_model.decode(r[at["value"]])) for r in rows)
    return [(number, received, tick) for number, received, tick in decoded if tick is not None]


def _repeats(rows):
    first, found = {}, set()
    for number, _, tick in sorted(_good(rows), key=lambda g: g[0]):
        for column in ("sequence", "trade_id"):
            before = first.setdefault((column, tick[column]), number)
            if before < number:
                found.add((number, column, tick[column], before))
    return found


def _silences(rows, as_of):
    """Tries every moment at which a product can fall silent or recover."""
    found, products = set(), {}
    for _, received, tick in _good(rows):
        if received <= as_of:
            products.setdefault(tick["product_id"], []).append((received, max(received, tick["time"]), tick["time"] + MINUTE))
    for product, ticks in products.items():
        begin = min(t[0] for t in ticks)
        fired = None
        for moment in sorted({begin, *(t[1] for t in ticks), *(t[2] for t in ticks)}):
            if not begin <= moment <= as_of:
                continue
            alive = any(start <= moment < end for _, start, end in ticks)
            if not alive and fired is None:
                fired = moment
            elif alive and fired is not None:
                found.add((product, fired, moment))
                fired = None
        if fired is not None:
            found.add((product, fired, None))
    return found


def _rows(df):
    utc = lambda v: v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v
    rows = [tuple(map(utc, r)) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("seed,cuts", [(1, [0, 120]), (2, [0, 1, 50, 51, 120])])
def test_batches_and_retries_do_not_change_the_reports(spark, tmp_path, seed, cuts):
    rows = _frames(seed)
    ids, watch = SeenIds(spark, f"{tmp_path}/ids"), SilenceWatch(spark, f"{tmp_path}/silence")
    for batch, (a, b) in enumerate(zip(cuts, cuts[1:])):
        part = spark.createDataFrame(rows[a:b], FRAME_SCHEMA)
        for _ in range(1 + batch % 2):
            ids.write_batch(part, batch)
            watch.write_batch(part, batch)
        assert _rows(ids.repeats()) == _repeats(rows[:b])
    as_of = _good(rows)[-1][1] + 2 * MINUTE
    watch.settle(parse_instant(as_of))
    assert _rows(watch.alerts()) == _silences(rows, as_of)


def test_restarted_streams_go_on(spark, tmp_path):
    rows = _frames(3)
    landing = f"{tmp_path}/landing"
    for part in (rows[:60], rows[60:]):
        spark.createDataFrame(part, FRAME_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        for start, name in ((start_repeated_ids, "ids"), (start_silence_alerts, "silence")):
            start(stream_table(spark, landing, FRAME_SCHEMA), f"{tmp_path}/{name}", f"{tmp_path}/{name}-checkpoint").awaitTermination()
    assert _rows(SeenIds(spark, f"{tmp_path}/ids").repeats()) == _repeats(rows)
    watch = SilenceWatch(spark, f"{tmp_path}/silence")
    watch.settle(parse_instant(START + dt.timedelta(days=1)))
    assert _rows(watch.alerts()) == _silences(rows, START + dt.timedelta(days=1))


def test_alert_fires_though_no_frame_follows(spark, tmp_path):
    landing, root = f"{tmp_path}/landing", f"{tmp_path}/silence"
    spark.createDataFrame(_frames(5, 1), FRAME_SCHEMA).coalesce(1).write.parquet(landing)
    query = start_silence_alerts(with_clock(stream_table(spark, landing, FRAME_SCHEMA)), root, f"{tmp_path}/checkpoint", {"processingTime": "1 second"})
    try:
        until = time.monotonic() + 60
        while SilenceWatch(spark, root).alerts().count() == 0 and time.monotonic() < until:
            time.sleep(1)
        assert query.exception() is None
    finally:
        query.stop()
    assert [r.recovered_at for r in SilenceWatch(spark, root).alerts().collect()] == [None]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_jobs_equal_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    frames = read_frames(spark, table_path(tables, "feed_frames")).select(*FRAME_SCHEMA.names).where("value IS NOT NULL")
    rows = [tuple(v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in r) for r in frames.collect()]
    assert _rows(repeated_ids_job(spark, tables)) == _repeats(rows)
    as_of = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    heard = [r for r in rows if r[FRAME_SCHEMA.names.index("received_at")] is not None]
    assert _rows(silence_alerts_job(spark, tables)) == _silences(heard, as_of)
