"""CSV exports as real files: reading a folder, ranking it and writing exports anew with their local time."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from candlewatch.plans import jobs
from candlewatch.sources import csv_lines
from candlewatch.sources.csv_lines import with_local_time_field
from candlewatch.sources.text_files import read_text_files, write_text_files

LINES = "path string, line_no long, line string"


def test_text_files_round_trip(spark, tmp_path):
    # Made-up lines: carriage returns, an empty line and names with a space and a percent sign.
    rows = [("a/one file.csv", 1, "x,y\r"), ("a/one file.csv", 2, ""), ("a/one file.csv", 3, "é,2\r"), ("b/50%.csv", 1, "only")]
    lines = spark.createDataFrame(rows[::-1], LINES)
    write_text_files(lines, str(tmp_path / "files"))
    write_text_files(lines, str(tmp_path / "files"))
    assert (tmp_path / "files/a/one file.csv").read_bytes() == "x,y\r\n\né,2\r\n".encode()
    assert sorted(map(tuple, read_text_files(spark, str(tmp_path / "files"), str(tmp_path / "lines")).collect())) == rows


def test_lines_of_a_split_file_are_numbered(spark, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files/long.csv").write_text("".join(f"{i}\n" for i in range(1, 5001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = read_text_files(spark, str(tmp_path / "files"), str(tmp_path / "lines")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 5000 and all(r.line == str(r.line_no) for r in got)


def test_path_outside_the_folder_is_refused(spark, tmp_path):
    with pytest.raises(Exception, match="not below the output folder"):
        write_text_files(spark.createDataFrame([("../x.csv", 1, "a")], LINES), str(tmp_path / "files"))
    assert not (tmp_path / "x.csv").exists()


def test_local_time_field(spark):
    # Made-up exports: quotes, carriage returns, odd numbers, short lines and files that must not change.
    files = {
        "a.csv": [
            ('close,"timestamp",note\r', 'close,"timestamp",datetime_kst,note\r'),
            ('1,"1704121200000",x\r', '1,"1704121200000",2024-01-02 00:00:00+09:00,x\r'),
            ("1,1704121200250,x", "1,1704121200250,2024-01-02 00:00:00.250000+09:00,x"),
            ("1,n/a,x", "1,n/a,,x"),
            ("1,1e30,x", "1,1e30,,x"),
            ("1,583000000000,x", "1,583000000000,1988-06-23 02:26:40+10:00,x"),
            ("1", "1"),
        ],
        "last.csv": [("close,timestamp", "close,timestamp,datetime_kst"), ("1,0", "1,0,1970-01-01 09:00:00+09:00")],
        "has.csv": [("timestamp,datetime_kst", None), ("0,then", None)],
        "lacks.csv": [("time,close", None), ("0,1", None)],
    }
    rows = [(path, i + 1, old) for path, pairs in files.items() for i, (old, _) in enumerate(pairs)]
    want = sorted((path, i + 1, new or old) for path, pairs in files.items() for i, (old, new) in enumerate(pairs))
    once = with_local_time_field(spark.createDataFrame(rows, LINES))
    assert sorted(map(tuple, once.collect())) == want
    assert sorted(map(tuple, with_local_time_field(once).collect())) == want


def test_folder_ranking_equals_the_counts_of_the_lines(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.001"
    write_text_files(spark.read.parquet(f"{tables}/csv_lines.parquet"), str(tmp_path / "files"))
    files = spark.read.parquet(f"{tables}/candle_files.parquet")
    ranked = jobs.export_folder_ranking(spark, files, str(tmp_path / "files"), str(tmp_path / "out")).collect()
    counts = {(r.path, r.method): (r.status, r.anomaly_count) for r in jobs.symbol_status_counts(spark, tables).collect()}
    assert {(r.path, m): (r.status, r[m]) for r in ranked for m in ("iqr", "volatility", "percentile", "composite", "realtime")} == counts
    order = sorted(ranked, key=lambda r: (-r.total, r.symbol, r.venue, r.path))
    assert [r["rank"] for r in order] == list(range(1, files.count() + 1))
    assert spark.read.parquet(str(tmp_path / "out/method_ranking")).count() == 5 * len(ranked)


def test_given_local_time_is_exported_unchanged(spark, data_dir, tmp_path):
    candles = spark.read.parquet(f"{data_dir}/sf0.001/candles.parquet").limit(20)
    candles.selectExpr("*", "'2001-02-03T04:05:06+09:00' as datetime_kst").write.parquet(str(tmp_path / "candles.parquet"))
    got = jobs.local_time_export(spark, str(tmp_path), output_dir=str(tmp_path / "out"))
    assert {str(r.datetime_kst) for r in got.collect()} == {"2001-02-03 04:05:06"}


def test_deliveries_merge_into_a_given_table(spark, data_dir, tmp_path):
    tables, table = f"{data_dir}/sf0.001", str(tmp_path / "bars")
    first = jobs.candle_upsert(spark, tables, table_dir=table).count()
    assert jobs.candle_upsert(spark, tables, batches=1, table_dir=table).count() == first > 0


def test_only_changed_exports_are_parsed_again(spark, data_dir, tmp_path, monkeypatch):
    first, second, results = f"{data_dir}/sf0.001", str(tmp_path / "second"), str(tmp_path / "results")
    files, lines = (spark.read.parquet(f"{first}/{name}.parquet") for name in ("candle_files", "csv_lines"))
    states = jobs.file_ingest_status(spark, first).filter("data_lines > 0").orderBy(F.col("status") != "ok", "path").limit(4).collect()
    cut, renamed, doubled, gone = [r.path for r in states]
    # The second delivery: one file is gone, one has lost its last lines, one has a new name, one has a line twice.
    kept = lines.filter((F.col("path") != gone) & ((F.col("path") != cut) | (F.col("line_no") < 40)))
    extra = lines.filter((F.col("path") == doubled) & (F.col("line_no") == 2)).dropDuplicates()
    rename = F.when(F.col("path") == renamed, "new name.csv").otherwise(F.col("path"))
    kept.union(extra).withColumn("path", rename).write.parquet(f"{second}/csv_lines.parquet")
    files.withColumn("path", rename).write.parquet(f"{second}/candle_files.parquet")

    parsed = []
    count = jobs._export_counts
    monkeypatch.setattr(jobs, "_export_counts", lambda s, f, rows, run: parsed.append({r.path for r in rows.select("path").distinct().collect()}) or count(s, f, rows, run))

    def state(tables, **options):
        return {r.path: tuple(r)[:-1] for r in jobs.export_refresh(spark, tables, **options).collect()}

    def whole(tables):
        found = {(r.path, r.method): (r.venue, r.symbol, r.status, r.anomaly_count) for r in jobs.symbol_status_counts(spark, tables).collect()}
        return {path: (path, *found[path, jobs.METHODS[0]][:3], *[found[path, m][3] for m in jobs.METHODS]) for path, _ in found}

    registered = {r.path for r in files.join(lines, "path", "left_semi").collect()}
    assert state(first, results_dir=results) == whole(first) and parsed[0] == registered
    assert len(state(first, results_dir=results)) == files.count() and parsed[-1] == set()
    again = state(second, results_dir=results)
    assert parsed[-1] == {cut, "new name.csv", doubled}
    assert again == whole(second) and again[gone][3] == "missing"


def test_folder_ranking_needs_no_feature_windows(spark, data_dir, tmp_path, monkeypatch):
    """Windows over whole files hold many times the memory of their arrays."""
    monkeypatch.setattr(csv_lines, "prepared_features", lambda *args: pytest.fail("features by windows"))
    files, lines = [spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet") for name in ("candle_files", "csv_lines")]
    write_text_files(lines, str(tmp_path))
    assert jobs.export_folder_ranking(spark, files, str(tmp_path)).agg(F.max("total")).first()[0] > 0


@pytest.mark.parametrize("name", ["symbol_status_counts", "export_refresh"])
def test_counts_need_no_feature_windows(spark, data_dir, monkeypatch, name):
    monkeypatch.setattr(csv_lines, "prepared_features", lambda *args: pytest.fail("features by windows"))
    assert getattr(jobs, name)(spark, f"{data_dir}/sf0.001").filter("status = 'ok'").count() > 0


def test_counts_hold_the_lines_once(spark, data_dir, monkeypatch):
    """Aggregating the lines by timestamp takes several times the memory of sorting them by file."""
    monkeypatch.setattr(csv_lines, "first_line_bars", lambda *args: pytest.fail("lines are aggregated"))
    assert jobs.symbol_status_counts(spark, f"{data_dir}/sf0.001").filter("status = 'ok'").count() > 0


def test_totals_of_exports_are_joined_once(spark, data_dir, monkeypatch):
    """Each join sorts its tables in memory."""
    plans, count = [], jobs._export_counts

    def counted(*args):
        counts = count(*args)
        plans.append(counts._jdf.queryExecution().optimizedPlan().toString())
        return counts

    monkeypatch.setattr(jobs, "_export_counts", counted)
    assert jobs.export_refresh(spark, f"{data_dir}/sf0.001").filter("refreshed").count() > 0
    assert len(re.findall(r"Relation \[[^\]]*feature_rows", plans[0])) == 1
