"""Physical plans: pushdown, pruning, and no Python in the hot path."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, spark_rows
from ticktape.plans import checks, feed, monitoring

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    monitoring.ingestion_rate_job,
    monitoring.alert_timeline_job, monitoring.trade_id_gaps_job, checks.quality_report_job,
    feed.rejected_frames_job, feed.arrival_lag_quantiles_job, monitoring.ingestion_rate_rollup_job,
])
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_rollup_report_reads_no_ticks(spark, sf001):
    assert "ticker.parquet" not in _plan(monitoring.ingestion_rate_rollup_job(spark, sf001))
