"""Current bars: the latest delivery wins, and a tie on received_at never mixes rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from candlewatch.sources import bars, upsert
from candlewatch.sources.bars import current_bars

SCHEMA = "venue string, symbol string, timestamp bigint, open double, high double, low double, close double, volume double, received_at timestamp"
T0 = dt.datetime(2025, 1, 1, 0, 5)


def _rows():
    late = T0 + dt.timedelta(days=2)
    return [
        ("v", "S", 60000, 1.0, 2.0, 0.5, 1.5, 10.0, T0),
        ("v", "S", 60000, 1.0, 2.0, 0.5, 1.5, 10.0, T0),  # re-delivery
        ("v", "S", 60000, 1.0, 2.5, 0.5, 1.6, 11.0, late),  # revision
        ("v", "S", 120000, 9.0, 9.0, 9.0, 9.0, 9.0, T0),  # tie on received_at with the next row
        ("v", "S", 120000, 3.0, 4.0, 2.0, 3.5, float("nan"), T0),
        ("v", "s", 60000, None, None, None, None, None, T0),  # symbols compare exactly
    ]


def test_latest_delivery_and_ties(spark):
    df = spark.createDataFrame(_rows(), SCHEMA).repartition(3)
    got = {(r.symbol, r.timestamp): tuple(r)[3:] for r in current_bars(df).collect()}
    assert got[("S", 60000)] == (1.0, 2.5, 0.5, 1.6, 11.0)
    assert got[("S", 120000)] in {(9.0, 9.0, 9.0, 9.0, 9.0), (3.0, 4.0, 2.0, 3.5, None)}
    assert got[("s", 60000)] == (None,) * 5


def test_upsert_laws(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    once = upsert.merge_deliveries(None, df)
    first = sorted(map(tuple, once.collect()), key=str)
    again = sorted(map(tuple, upsert.merge_deliveries(once, once).collect()), key=str)
    split = upsert.merge_deliveries(upsert.merge_deliveries(None, df.filter("timestamp = 60000")), df.filter("timestamp <> 60000"))
    assert len({(r.symbol, r.timestamp) for r in once.collect()}) == once.count() == 3
    assert str(first) == str(again)
    assert str(first) == str(sorted(map(tuple, split.collect()), key=str))


def test_projection_requires_columns(spark):
    df = spark.createDataFrame(_rows(), SCHEMA).drop("close")
    try:
        bars.ohlcv_projection(df)
    except ValueError as e:
        assert "close" in str(e)
    else:
        raise AssertionError("missing column not reported")


def _dated_rows():
    """Made-up deliveries over three bar dates, with a repeat and a later revision."""
    day = 86_400_000
    base = 1_735_689_600_000  # 2025-01-01 00:00 UTC
    rows = []
    for d in range(3):
        for m in range(4):
            ts = base + d * day + m * 60000
            rows.append(("v", "S", ts, 1.0, 2.0, 0.5, 1.0 + d + m / 10, 10.0, T0 + dt.timedelta(days=d, minutes=m)))
    rows.append(rows[0])
    rows.append(("v", "S", base + day, 1.0, 2.0, 0.5, 9.9, 11.0, T0 + dt.timedelta(days=5)))
    return rows


def _files(path):
    import os

    return {os.path.join(r, f) for r, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")}


def test_merge_into_rewrites_only_touched_dates(spark, tmp_path):
    df = spark.createDataFrame(_dated_rows(), SCHEMA)
    whole, split = str(tmp_path / "whole"), str(tmp_path / "split")
    upsert.merge_into(spark, whole, df, str(tmp_path / "s0"), exists=False)
    expected = sorted(map(tuple, upsert.merge_deliveries(None, df).collect()), key=str)
    got = sorted(map(tuple, upsert.read_bar_table(spark, whole).select(*upsert.MERGED_COLUMNS).collect()), key=str)
    assert got == expected
    # Merging in two batches, the late revision last, gives the same table.
    early = df.filter(F.col("received_at") < T0 + dt.timedelta(days=4))
    upsert.merge_into(spark, split, early, str(tmp_path / "s1"), exists=False)
    before = _files(split)
    upsert.merge_into(spark, split, df.filter(F.col("received_at") >= T0 + dt.timedelta(days=4)), str(tmp_path / "s2"), exists=True)
    after = _files(split)
    got_split = sorted(map(tuple, upsert.read_bar_table(spark, split).select(*upsert.MERGED_COLUMNS).collect()), key=str)
    assert got_split == expected
    # Only the revised bar's date was rewritten.
    changed = {p.split("bar_date=")[1].split("/")[0] for p in before ^ after}
    assert changed == {"2025-01-02"}
    # Merging the same deliveries again changes nothing.
    upsert.merge_into(spark, whole, df, str(tmp_path / "s3"), exists=True)
    again = sorted(map(tuple, upsert.read_bar_table(spark, whole).select(*upsert.MERGED_COLUMNS).collect()), key=str)
    assert again == expected
