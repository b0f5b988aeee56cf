"""The quality report's 47 counts, restated in DuckDB; the build-all report."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import duck
from ticktape.plans import checks, models

TICK = ["sequence", "trade_id", "price", "last_size", "time", "open_24h", "volume_24h", "low_24h", "high_24h",
        "volume_30d", "best_bid", "best_bid_size", "best_ask", "best_ask_size"]
STAGED = {"sequence": "sequence_id", "time": "trade_time"}


def _expected_tick_checks(tables: str) -> dict:
    con = duck(tables)
    want = {}
    for c in TICK:
        n = con.execute(f'SELECT count(*) FROM ticker WHERE "{c}" IS NULL').fetchone()[0]
        want[("ticker", c, "not_null")] = n
        want[("staged_trades", STAGED.get(c, c), "not_null")] = n
    for c in ("sequence", "trade_id"):
        n = con.execute(f'SELECT count(*) FROM (SELECT "{c}" FROM ticker WHERE "{c}" IS NOT NULL '
                        f'GROUP BY 1 HAVING count(*) > 1)').fetchone()[0]
        want[("ticker", c, "unique")] = n
        want[("staged_trades", STAGED.get(c, c), "unique")] = n
    n = con.execute("SELECT count(DISTINCT side) FROM ticker WHERE side NOT IN ('buy', 'sell')").fetchone()[0]
    want[("ticker", "side", "accepted_values")] = n
    want[("staged_trades", "side", "accepted_values")] = n
    return want


def test_quality_report(spark, odd):
    got = {(r.relation, r.column, r.check): r.failures for r in checks.quality_report_job(spark, odd).collect()}
    assert len(got) == 47
    want = _expected_tick_checks(odd)
    assert {k: got[k] for k in want} == want
    rest = {k: v for k, v in got.items() if k not in want}
    assert len(rest) == 13 and all(v == 0 for v in rest.values())


def test_build_all_models_reports_checks(spark, sf001, tmp_path):
    root = str(tmp_path / "models")
    mart = models.build_all_models_job(spark, sf001, models_dir=root)
    report = models.model_catalog(spark, root).read("checks")
    recon = report.where(F.col("check") == "reconcile_vwap").first().failures
    assert recon == checks.reconcile_vwap_job(spark, sf001).count()
    stored = {(r.relation, r.column, r.check): r.failures for r in report.collect()}
    assert {k: stored[k] for k in _expected_tick_checks(sf001)} == _expected_tick_checks(sf001)
    for name in ("staged_trades", "minute_spine", "minute_bars", "vwap_5_minute"):
        assert models.model_catalog(spark, root).read(name).count() > 0
    assert mart.count() == models.model_catalog(spark, root).read("vwap_5_minute").count()
