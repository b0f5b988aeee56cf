"""Reports against brute-force Python over random tick sets and random as_of."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ticktape.config import TICK_SCHEMA
from ticktape.plans import monitoring

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 10, tzinfo=UTC)
US = 1_000_000

tick = st.tuples(
    st.integers(0, 3 * 3600 - 1),  # seconds after BASE
    st.one_of(st.none(), st.just(float("nan")), st.just(0.0), st.floats(0.01, 1000)),  # price
    st.one_of(st.none(), st.just(float("nan")), st.just(0.0), st.floats(0.001, 10)),  # size
    st.sampled_from(["A", "B", ""]),
)


def _rows(ticks):
    out = []
    for i, (sec, price, size, product) in enumerate(ticks):
        t = BASE + dt.timedelta(seconds=sec)
        out.append((i, i, price, size, t, product, "buy", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0))
    return out


def _us(t: dt.datetime) -> int:
    return int((t - dt.datetime(1970, 1, 1, tzinfo=UTC)).total_seconds()) * US


def _ok(x):
    return x is not None and not math.isnan(x)


PROFILE = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@PROFILE
@given(st.lists(tick, max_size=40), st.integers(0, 4 * 3600))
def test_minute_reports(spark, ticks, as_of_offset):
    as_of = _us(BASE) + as_of_offset * US + 250_000
    df = spark.createDataFrame(_rows(ticks), TICK_SCHEMA).repartition(3)
    remaining = [(_us(BASE) + s * US, p, z, k) for s, p, z, k in ticks if _us(BASE) + s * US <= as_of]
    hi = as_of - as_of % (60 * US)
    upto = df.where(df.time <= BASE + dt.timedelta(microseconds=as_of - _us(BASE)))

    # Ingestion rate.
    want = {}
    if remaining:
        lo = min(u for u, *_ in remaining)
        lo -= lo % (60 * US)
        want = {m: 0 for m in range(lo, hi, 60 * US)}
        for u, _, z, _ in remaining:
            m = u - u % (60 * US)
            if m in want and _ok(z) and z > 0:
                want[m] += 1
    got = {_us(r.minute.replace(tzinfo=UTC)): r.num_rows for r in monitoring.ingestion_rate(upto, as_of).collect()}
    assert got == want

    # Alert timeline and outages.
    timeline = {}
    if remaining:
        first = min(u for u, *_ in remaining)
        first += (-first) % (60 * US)
        for t in range(first, hi + 1, 60 * US):
            timeline[t] = sum(1 for u, *_ in remaining if t - 60 * US < u <= t)
    got = {_us(r.eval_time.replace(tzinfo=UTC)): r.n for r in monitoring.alert_timeline(upto, as_of).collect()}
    assert got == timeline
    states = sorted((t, "firing" if n < 1 else "normal") for t, n in timeline.items())
    changes = [(t, s) for i, (t, s) in enumerate(states) if i == 0 or states[i - 1][1] != s]
    got = sorted((_us(r.eval_time.replace(tzinfo=UTC)), r.state) for r in monitoring.alert_transitions(upto, as_of).collect())
    assert got == changes
    silent_runs = []
    run = []
    active = {u - u % (60 * US) for u, *_ in remaining}
    for m in sorted(want):
        if m in active:
            if len(run) >= 2:
                silent_runs.append((run[0], run[-1] + 60 * US, len(run)))
            run = []
        else:
            run.append(m)
    if len(run) >= 2:
        silent_runs.append((run[0], run[-1] + 60 * US, len(run)))
    got = sorted((_us(r.outage_start.replace(tzinfo=UTC)), _us(r.outage_end.replace(tzinfo=UTC)), r.minutes)
                 for r in monitoring.feed_outages(upto, as_of).collect())
    assert got == silent_runs
