"""Plan checks: batch queries stay JVM-side and never funnel a table into one partition."""

from __future__ import annotations

import os

import pytest

from candlewatch.plans import jobs

# Jobs that write datasets or run a stream while they build their result; they are exercised elsewhere.
WRITERS = {
    "csv_candle_sink",
    "local_time_export",
    "csv_candle_ingest",
    "candle_upsert",
    "anomaly_ranking_run",
    "trading_pattern_report",
    "stream_causal_scores",
    "file_ingest_status",
    "symbol_status_counts",
    "export_folder_ranking",
    "export_local_time_rewrite",
}
# Rankings gather one count per partition (and group) into a single partition to compute offsets; that table is
# bounded by the partition count, not by the data.
RANKINGS = {"method_ranking", "overall_ranking"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
BATCH_JOBS = sorted(
    name
    for name, fn in vars(jobs).items()
    if callable(fn) and getattr(fn, "__module__", "") == jobs.__name__ and not name.startswith("_") and name not in WRITERS
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_plan_is_jvm_side_and_partitioned(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan], plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in RANKINGS:
        assert "SinglePartition" not in plan, plan
