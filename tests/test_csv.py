"""CSV exports: header binding, null words, bad files, status and the written datasets."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from candlewatch.sources import csv_datasets, csv_lines

# Made-up export files for the test: odd layouts on purpose.
FILES = {
    # Reordered header, extra columns, CR line ends, a quoted long note, exponent numbers and null words.
    "ok/a.csv": [
        "market,close,timestamp,volume,open,high,low,note\r",
        'X,1.5,1735689600000,10,1.4,1.6,1.3,"' + "x" * 2100 + '"\r',
        "X,1.6e0,1.73568966E12,n/a,1.5,1.7,1.4,\r",
        "X,,1735689720000,NaN,1.6,1.8,1.5,\r",
        "X,1.7,1735689720000,12,1.6,1.8,1.5,\r",
    ],
    # No close column: malformed.
    "bad/no_close.csv": ["timestamp,open,high,low,volume", "1735689600000,1,2,0.5,3"],
    # Text in a number field: malformed, but still scanned with a null.
    "bad/text.csv": ["timestamp,open,high,low,close,volume", "1735689600000,1,2,0.5,1.2.3,3", "1735689660000,--,2,0.5,1,3"],
}
REGISTRY = [("ok/a.csv", "v1", "AAA"), ("bad/no_close.csv", "v1", "BBB"), ("bad/text.csv", "v2", "CCC"), ("never/arrived.csv", "v2", "DDD")]


@pytest.fixture(scope="module")
def tables(spark):
    lines = [Row(path=p, line_no=i + 1, line=l) for p, ls in FILES.items() for i, l in enumerate(ls)]
    lines.append(Row(path="unlisted.csv", line_no=1, line="timestamp,open,high,low,close,volume"))
    lines.append(Row(path="unlisted.csv", line_no=2, line="1735689600000,1,1,1,1,1"))
    return (
        spark.createDataFrame([Row(path=p, venue=v, symbol=s) for p, v, s in REGISTRY]),
        spark.createDataFrame(lines, "path string, line_no bigint, line string"),
    )


def test_scan_binds_by_header(tables):
    _, lines = tables
    rows = [tuple(r) for r in csv_lines.csv_candle_scan(lines, "ok/a.csv").collect()]
    assert rows == [
        (2, 1735689600000, 1.4, 1.6, 1.3, 1.5, 10.0),
        (3, 1735689660000, 1.5, 1.7, 1.4, 1.6, None),
        (4, 1735689720000, 1.6, 1.8, 1.5, None, None),
        (5, 1735689720000, 1.6, 1.8, 1.5, 1.7, 12.0),
    ]


@pytest.mark.parametrize("path", ["bad/no_close.csv", "bad/text.csv", "never/arrived.csv"])
def test_scan_of_unusable_file_fails(tables, path):
    _, lines = tables
    with pytest.raises(ValueError, match=path):
        csv_lines.csv_candle_scan(lines, path)


def test_out_of_range_number_spoils_only_its_file(spark):
    head = "timestamp,open,high,low,close,volume"
    rows = [("big.csv", 1, head), ("big.csv", 2, "1e30,1,1,1,1,1"), ("ok.csv", 1, head), ("ok.csv", 2, "60000,1,1,1,1,1")]
    lines = spark.createDataFrame(rows, "path string, line_no long, line string")
    assert {r.path: r.fields_ok for r in csv_lines.file_validity(lines).collect()} == {"big.csv": False, "ok.csv": True}
    assert [r.path for r in csv_lines.usable_lines(lines).collect()] == ["ok.csv"]


def test_symbol_file_scan_keeps_rows_with_bad_text(tables):
    files, lines = tables
    out = {(r.path, r.line_no): r for r in csv_lines.symbol_file_scan(files, lines).collect()}
    assert set(out) == {("ok/a.csv", n) for n in (2, 3, 4, 5)} | {("bad/text.csv", 2), ("bad/text.csv", 3)}
    assert out[("bad/text.csv", 2)].close is None and out[("bad/text.csv", 3)].open is None
    assert out[("ok/a.csv", 2)].symbol == "AAA"


def test_status_and_ingest(tables):
    files, lines = tables
    status = {r.path: (r.status, r.data_lines) for r in csv_lines.file_status(files, lines).collect()}
    assert status == {
        "ok/a.csv": ("too_short", 4),
        "bad/no_close.csv": ("malformed", 1),
        "bad/text.csv": ("malformed", 2),
        "never/arrived.csv": ("missing", 0),
    }
    rows = csv_lines.csv_candle_rows(files, lines).collect()
    assert sorted(r.line_no for r in rows) == [2, 3, 4, 5] and {r.symbol for r in rows} == {"AAA"}


def test_csv_dataset_round_trip(spark, tmp_path):
    schema = "venue string, symbol string, timestamp bigint, open double, high double, low double, close double, volume double"
    rows = [("v", "S1", 1, 0.1, 1e-5, 12345.678901234567, None, 0.0), ("v", "S2", 2, 1 / 3, 2.0, -0.0, 5e300, 7.0)]
    df = spark.createDataFrame(rows, schema)
    out = str(tmp_path / "csv")
    csv_datasets.write_bars_csv(df, out)
    csv_datasets.write_bars_csv(df, out)  # a second write replaces the first
    back = csv_datasets.read_bars_csv(spark, out, df.columns)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    assert {p.name for p in (tmp_path / "csv").iterdir() if p.is_dir()} == {"symbol=S1", "symbol=S2"}


def test_local_datetime_backfill_is_idempotent(spark):
    df = spark.createDataFrame([("v", "S", 1704121200000, 1.0)], "venue string, symbol string, timestamp bigint, open double")
    once = csv_datasets.local_datetime_backfill(df)
    twice = csv_datasets.local_datetime_backfill(once)
    assert once.columns == ["venue", "symbol", "timestamp", "datetime_kst", "open"] == twice.columns
    assert str(once.first().datetime_kst) == "2024-01-02 00:00:00"


def test_folders_of_many_symbols_are_listed_by_few_tasks(spark, tmp_path):
    sc, n = spark.sparkContext, 60
    bars = spark.range(n).selectExpr("'v' venue", "concat('S', id) symbol", "id timestamp", *[f"1d {c}" for c in ("open", "high", "low", "close", "volume")])
    csv_datasets.write_bars_csv(bars, str(tmp_path / "bars"))
    sc.setJobGroup("listing", "read the dataset back")
    try:
        read = csv_datasets.read_bars_csv(spark, str(tmp_path / "bars"), bars.columns)
        jobs = [sc.statusTracker().getJobInfo(j) for j in sc.statusTracker().getJobIdsForGroup("listing")]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tasks = [sc.statusTracker().getStageInfo(s).numTasks for job in jobs for s in job.stageIds]
    assert tasks and max(tasks) <= 4 * sc.defaultParallelism < n
    assert sorted(read.collect()) == sorted(bars.collect())
