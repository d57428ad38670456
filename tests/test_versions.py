"""Versioned datasets: complete or absent, readable by number, withdrawn when too old."""

from datetime import datetime

import pytest

from candlewatch.plans import jobs
from candlewatch.sources.text_files import write_text_files
from candlewatch.sources.upsert import merge_with_changes
from candlewatch.sources.versions import VersionedDataset

DAY = 86_400_000


def test_versions(spark, tmp_path):
    root = tmp_path / "data"
    versions = VersionedDataset(spark, str(root))
    assert versions.numbers() == []
    with pytest.raises(ValueError, match="no version yet"):
        versions.path()
    for n in (1, 2, 3, 4):
        assert versions.publish(spark.range(n).write.parquet) == n

    def fail(folder):
        spark.range(9).write.parquet(folder)
        raise RuntimeError("the writer dies")

    with pytest.raises(RuntimeError):
        versions.publish(fail)
    assert spark.read.parquet(versions.path()).count() == 4 and spark.read.parquet(versions.path(2)).count() == 2
    assert versions.keep_newest(2) == [1, 2] and versions.numbers() == [3, 4]
    with pytest.raises(ValueError, match="no version 1"):
        versions.path(1)
    assert len(list(root.glob("data-*"))) == 2  # nothing is left of old versions and the failed writer

    later = VersionedDataset(spark, str(root))
    assert later.publish(spark.range(5).write.parquet) == 5
    assert later.keep_newest(1) == [3, 4] and later.numbers() == [5]
    assert len(list(root.glob("data-*"))) == 3  # files of an earlier run are left to their owner


def test_text_is_exported_exactly(spark, tmp_path):
    # Made-up names that differ only in white space, quotes and backslashes, and empty ones.
    names = [(" v", "X "), ("v", "X"), ("", ""), ('a"b\\', "a,b"), ("v", ""), ('"', "X")]
    rows = [(v, s, 60000, 1.0, 2.0, 0.5, None, 3.0, None) for v, s in names]
    schema = "venue string, symbol string, timestamp long, open double, high double, low double, close double, volume double, received_at timestamp"
    spark.createDataFrame(rows, schema).selectExpr("* except (received_at)", "timestamp'2025-01-01' as received_at").write.parquet(str(tmp_path / "candles.parquet"))
    for job in (jobs.csv_candle_sink, jobs.local_time_export):
        for _ in range(2):
            got = job(spark, str(tmp_path), output_dir=str(tmp_path / job.__name__)).collect()
            assert sorted((r.venue, r.symbol) for r in got) == sorted(names) and {r.close for r in got} == {None}


def test_empty_symbols_are_ingested(spark, data_dir, tmp_path):
    files = [("a.csv", "v", ""), ("b.csv", "v", " x")]
    lines = [(path, n, line) for path, _, _ in files for n, line in enumerate(["timestamp,open,high,low,close,volume", "60000,1,1,1,1,1"], 1)]
    spark.createDataFrame(files, "path string, venue string, symbol string").write.parquet(str(tmp_path / "candle_files.parquet"))
    spark.createDataFrame(lines, "path string, line_no long, line string").write.parquet(str(tmp_path / "csv_lines.parquet"))
    assert sorted(r.symbol for r in jobs.csv_candle_ingest(spark, str(tmp_path)).collect()) == ["", " x"]


def test_rewritten_exports_replace_those_of_an_earlier_run(spark, tmp_path):
    out = str(tmp_path / "out")
    for run, names in enumerate((["old.csv", "kept.csv"], ["kept.csv"])):
        lines = [(name, n, line) for name in names for n, line in enumerate(["timestamp,close", f"0,{run}"], 1)]
        spark.createDataFrame(lines, "path string, line_no long, line string").write.parquet(str(tmp_path / f"{run}/csv_lines.parquet"))
        jobs.export_local_time_rewrite(spark, str(tmp_path / str(run)), output_dir=out)
    newest = VersionedDataset(spark, out).path()
    assert [p.name for p in (tmp_path / newest).glob("*.csv")] == ["kept.csv"]
    assert (tmp_path / newest / "kept.csv").read_text() == "timestamp,datetime_kst,close\n0,1970-01-01 09:00:00+09:00,1\n"


def test_bars_of_other_days_are_not_merged_again(spark, tmp_path):
    """Made-up bars on three days; the delivery revises one of the second day and brings a new one."""
    columns = "venue string, symbol string, timestamp long, open double, high double, low double, close double, volume double, received_at timestamp"
    rows = lambda *bars: spark.createDataFrame([("v", "s", t, 1.0, 1.0, 1.0, close, 1.0, datetime(2025, 1, day)) for t, close, day in bars], columns)
    rows((0, 1.0, 1), (DAY, 1.0, 1), (DAY + 1, 1.0, 1), (2 * DAY, 1.0, 1)).write.parquet(str(tmp_path / "bars"))
    merged = merge_with_changes(spark.read.parquet(str(tmp_path / "bars")), rows((DAY, 2.0, 2), (DAY + 2, 3.0, 2)))
    found = {r.timestamp: (r.close, r.change) for r in merged.collect()}
    assert found == {0: (1.0, None), DAY: (2.0, "revised"), DAY + 1: (1.0, None), DAY + 2: (3.0, "new"), 2 * DAY: (1.0, None)}
    assert merged._jdf.queryExecution().optimizedPlan().nodeName() == "Union"
