"""Frame decoding and the reports over raw frames, against a plain-Python model."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math
import os

import duckdb
import pandas as pd
import pytest

import frame_model
from compare import assert_same_rows, duck_rows, spark_rows
from ticktape.config import TICK_COLUMNS
from ticktape.operators.decode import decode_frames, frame_kinds, good_ticks
from ticktape.plans import feed

UTC = dt.timezone.utc

# Made-up frames for the test: each line is one frame text and whether it is good.
GOOD_BASE = {
    "type": "ticker", "sequence": 5, "trade_id": 7, "price": "101.5", "last_size": "0.25",
    "time": "2026-03-02T00:02:51.012326Z", "product_id": "AB-CD", "side": "buy",
    "open_24h": "1", "volume_24h": "2", "low_24h": "3", "high_24h": "4", "volume_30d": "5",
    "best_bid": "101.4", "best_bid_size": "1.5", "best_ask": "101.6", "best_ask_size": "2.5",
}


def _frame(**changes) -> str:
    obj = dict(GOOD_BASE)
    for k, v in changes.items():
        if v is _DROP:
            obj.pop(k)
        else:
            obj[k] = v
    return json.dumps(obj)


_DROP = object()

HAND_MADE = [
    (_frame(), True),
    (_frame(price=None), False),
    (_frame(price="NaN"), False),
    (_frame(price="123.45d"), False),
    (_frame(price=97819.82), True),
    (_frame(trade_id=3.5), False),
    (_frame(sequence=2**63), False),
    (_frame(sequence=-1), False),
    (_frame(sequence="5"), False),
    (_frame(time="2026"), False),
    (_frame(time="2026-03-02T01:04:59.999999+01:00"), True),
    (_frame(time=_DROP), False),
    (_frame(type=_DROP), False),
    (_frame(best_bid=_DROP), True),
    (_frame(trade_flags="x"), False),
    (_frame(side="hold"), True),
    (_frame(product_id=" ab-cd"), True),
    (_frame(side=5), False),
    (_frame(type="heartbeat"), False),
    ("[" + _frame() + "]", False),
    ("42", False),
    ("null", False),
    ("", False),
    ("   ", False),
    ("{}", False),
    (_frame()[:40], False),
    ("invalid json", False),
    (_frame(price=1e400 if False else "1e400"), False),
    (_frame(price="-2.5"), True),
    (_frame(last_size="1.0E-5"), True),
]


def test_hand_made_frames(spark):
    rows = [(i, dt.datetime(2026, 3, 2, tzinfo=UTC), "landing/x.jsonl", text) for i, (text, _) in enumerate(HAND_MADE)]
    frames = spark.createDataFrame(rows, "frame_no long, received_at timestamp, landed_file string, value string")
    got = {r.frame_no: r for r in decode_frames(frames).collect()}
    for i, (text, good) in enumerate(HAND_MADE):
        assert (got[i].reason is None) == good, (text, got[i].reason)
        assert (frame_model.decode(text) is not None) == good, text
    # An offset is converted to UTC and truncated to the second.
    assert got[10].time.replace(tzinfo=UTC) == dt.datetime(2026, 3, 2, 0, 4, 59, tzinfo=UTC)
    # Absent fields take 0; strings are kept exactly.
    assert got[13].best_bid == 0.0
    assert got[16].product_id == " ab-cd"
    assert got[4].price == 97819.82


def _frames_pd(tables: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(tables, "feed_frames.parquet"))


def _model_ticks(tables: str) -> pd.DataFrame:
    fr = _frames_pd(tables)
    out = []
    for row in fr.itertuples():
        m = frame_model.decode(row.value)
        if m is not None:
            m = dict(m)
            m["frame_no"] = row.frame_no
            m["received_at"] = row.received_at
            m["landed_file"] = row.landed_file
            out.append(m)
    return pd.DataFrame(out)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_decode_matches_model(spark, request, which):
    tables = request.getfixturevalue(which)
    decoded = decode_frames(feed.frames_job_input(spark, tables)).collect()
    for r in decoded:
        m = frame_model.decode(r.value)
        assert (m is None) == (r.reason is not None), (r.value[:200], r.reason)
        if m is not None:
            for k in TICK_COLUMNS:
                v = getattr(r, k)
                if k == "time":
                    v = v.replace(tzinfo=UTC)
                assert v == m[k], (k, v, m[k])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rejected_and_audit(spark, request, which):
    tables = request.getfixturevalue(which)
    fr = _frames_pd(tables)
    bad = {row.frame_no for row in fr.itertuples() if frame_model.decode(row.value) is None}
    rej = feed.rejected_frames_job(spark, tables).collect()
    assert {r.frame_no for r in rej} == bad
    assert all(r.reason for r in rej)
    audit = {r.landed_file: r for r in feed.ingest_file_audit_job(spark, tables).collect()}
    for name, g in fr.groupby("landed_file"):
        a = audit[name]
        accepted = sum(1 for n in g.frame_no if n not in bad)
        assert (a.frames, a.accepted, a.rejected) == (len(g), accepted, len(g) - accepted)
        assert a.first_received.replace(tzinfo=UTC) == g.received_at.min().to_pydatetime()
        assert a.last_received.replace(tzinfo=UTC) == g.received_at.max().to_pydatetime()
    assert len(audit) == fr.landed_file.nunique()


def test_late_frames_and_lag_quantiles(spark, sf001):
    ticks = _model_ticks(sf001)
    lag = {r.frame_no: (r.received_at.to_pydatetime() - r.time).total_seconds() for r in ticks.itertuples()}
    late = {r.frame_no: r for r in feed.late_frames_job(spark, sf001).collect()}
    assert set(late) == {n for n, s in lag.items() if s > 60}
    for n, r in late.items():
        assert math.isclose(r.lag_seconds, lag[n], rel_tol=1e-12, abs_tol=1e-6)
    by_hour = collections.defaultdict(list)
    for r in ticks.itertuples():
        h = r.received_at.floor("h").to_pydatetime()
        by_hour[h].append(lag[r.frame_no])
    got = {r.hour.replace(tzinfo=UTC): r for r in feed.arrival_lag_quantiles_job(spark, sf001).collect()}
    assert set(got) == set(by_hour)
    for h, lags in by_hour.items():
        lags.sort()
        n = len(lags)
        assert got[h].frames == n
        for q, v in ((0.5, got[h].p50_lag), (0.99, got[h].p99_lag)):
            exact_rank = math.ceil(q * n)
            tol = max(1, math.floor(0.01 * n))
            lo, hi = lags[max(exact_rank - 1 - tol, 0)], lags[min(exact_rank - 1 + tol, n - 1)]
            assert lo - 1e-6 <= v <= hi + 1e-6


def _kind(text: str) -> str:
    try:
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_object"
    return obj["type"] if isinstance(obj.get("type"), str) else "no_type"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_frame_type_counts_and_arrival_rate(spark, request, which):
    tables = request.getfixturevalue(which)
    fr = _frames_pd(tables)
    fr["kind"] = fr.value.map(_kind)
    fr["hour"] = fr.received_at.dt.floor("h")
    want = collections.Counter(zip(fr.hour.map(lambda t: t.to_pydatetime()), fr.kind))
    got = {(r.hour.replace(tzinfo=UTC), r.kind): r.frames for r in feed.frame_type_counts_job(spark, tables).collect()}
    assert got == dict(want)
    fr["minute"] = fr.received_at.dt.floor("min")
    rate = {r.minute.replace(tzinfo=UTC): (r.frames, r.ticker_frames) for r in feed.frame_arrival_rate_job(spark, tables).collect()}
    first, last = fr.minute.min(), fr.minute.max()
    assert len(rate) == int((last - first).total_seconds() // 60) + 1
    counts = fr.groupby("minute").agg(frames=("kind", "size"), ticker=("kind", lambda k: int((k == "ticker").sum())))
    for m, row in counts.iterrows():
        assert rate[m.to_pydatetime()] == (row.frames, row.ticker)
    assert sum(v[0] for v in rate.values()) == len(fr)


def test_subscription_filter(spark, sf001):
    fr = _frames_pd(sf001)
    subs = pd.read_parquet(os.path.join(sf001, "feed_subscriptions.parquet"))
    allowed = set()
    channel_types = {"ticker": ["ticker"], "heartbeat": ["heartbeat"], "level2": ["snapshot", "l2update"]}
    for r in subs.itertuples():
        for t in channel_types.get(r.channel, []):
            allowed.add((t, r.product_id))
    want = set()
    for r in fr.itertuples():
        try:
            obj = json.loads(r.value)
        except ValueError:
            continue
        if isinstance(obj, dict) and isinstance(obj.get("type"), str) and isinstance(obj.get("product_id"), str):
            if (obj["type"], obj["product_id"]) in allowed:
                want.add(r.frame_no)
    got = feed.subscription_filter_job(spark, sf001).collect()
    assert {r.frame_no for r in got} == want
    assert len(got) == len(want)


def _duck_over_ticks(ticks: pd.DataFrame, extra_ticker: str | None = None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    t = ticks[TICK_COLUMNS].copy()
    t["time"] = pd.to_datetime(t["time"], utc=True)
    con.register("model_ticks", t)
    if extra_ticker:
        con.execute(f"CREATE VIEW ticker AS SELECT * FROM model_ticks UNION ALL "
                    f"SELECT {', '.join(TICK_COLUMNS)} FROM read_parquet('{extra_ticker}')")
    else:
        con.execute("CREATE VIEW ticker AS SELECT * FROM model_ticks")
    return con


def test_frame_kinds_never_null(spark, odd):
    kinds = frame_kinds(feed.frames_job_input(spark, odd))
    assert kinds.where("kind is null").count() == 0
    assert good_ticks(decode_frames(feed.frames_job_input(spark, odd))).where("time is null").count() == 0


# Made-up frames: text, is it a good ticker frame, kind. Each outcome is written by hand.
STRICT = [
    (_frame() + "\n", True, "ticker"),
    ("\t" + _frame() + "\r\n", True, "ticker"),
    (_frame() + _frame(), False, "not_json"),
    (_frame() + ", " + _frame(), False, "not_json"),
    (_frame() + "}", False, "not_json"),
    (_frame() + " junk }", False, "not_json"),
    (_frame().replace('"', "'"), False, "not_json"),
    (_frame(price="1.5\n"), False, "ticker"),
    (_frame(time="2026-03-02T00:02:51Z\n"), False, "ticker"),
    (_frame()[:-1] + ', "price": "2"}', True, "ticker"),
    ('{"type":"heartbeat"} xx', False, "not_json"),
    ('{"type":"heartbeat"}\n', False, "heartbeat"),
    ('{"type":5}', False, "no_type"),
    ("[1, 2]", False, "not_object"),
    ("1],[2", False, "not_json"),
    ("", False, "not_json"),
    (None, False, "not_json"),
]


def test_frames_are_judged_by_strict_json(spark):
    frames = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(STRICT)], "frame_no long, value string")
    good = {r["frame_no"]: r["reason"] is None for r in decode_frames(frames).collect()}
    kinds = {r["frame_no"]: r["kind"] for r in frame_kinds(frames).collect()}
    assert [(t, good[i], kinds[i]) for i, (t, _, _) in enumerate(STRICT)] == STRICT
