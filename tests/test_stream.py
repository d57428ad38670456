"""The streaming causal scorer equals the batch score on the accepted rows, for any micro-batch split and across a restart."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import time

import numpy as np
import pandas as pd
import pytest

from candlewatch.plans import jobs
from candlewatch.operators.features import prepared_features
from candlewatch.operators.scores import causal_anomalies
from candlewatch.schema import CANDLE_SCHEMA
from candlewatch.sources.bars import current_bars
from candlewatch.streaming import causal_stream

N_FILES = 4


def _deliveries(seed=7):
    """Made-up candles for the test: two series, repeats, revisions, late and out-of-order rows, a null and a zero volume."""
    rnd = random.Random(seed)
    t0 = dt.datetime(2025, 1, 1)
    rows = []
    for venue, symbol, n in (("v1", "AAA", 90), ("v2", "BBB", 60)):
        price = 10.0
        for i in range(n):
            price *= 1 + rnd.gauss(0, 0.01)
            vol = 0.0 if i == 40 else abs(rnd.gauss(100, 30))
            close = None if i == 20 else price
            ts = i * 60000
            recv = t0 + dt.timedelta(minutes=i + 1, seconds=rnd.randint(0, 30))
            rows.append((venue, symbol, ts, price, price * 1.01, price * 0.99, close, vol, recv))
            if i % 7 == 0:
                rows.append((venue, symbol, ts, price, price * 1.01, price * 0.99, close, vol, recv))
            if i % 11 == 5:
                rows.append((venue, symbol, ts, price, price * 1.02, price * 0.98, price * 1.001, vol + 1, recv + dt.timedelta(minutes=3)))
    return sorted(rows, key=lambda r: r[8])


def _accepted(rows):
    last, out = {}, []
    for r in rows:
        key = (r[0], r[1])
        if key in last and r[2] <= last[key]:
            continue
        last[key] = r[2]
        out.append(r)
    return out


def _write_files(spark, rows, folder, n_files):
    size = math.ceil(len(rows) / n_files)
    for i in range(n_files):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, CANDLE_SCHEMA).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def _batch_expected(spark, rows):
    df = spark.createDataFrame(_accepted(rows), CANDLE_SCHEMA).drop("received_at")
    out = causal_anomalies(prepared_features(df)).filter("realtime_anomaly_score IS NOT NULL")
    return sorted((r.venue, r.symbol, r.timestamp, round(r.realtime_anomaly_score, 12), r.realtime_anomaly_flag) for r in out.collect())


def _rows_of(df):
    return sorted((r.venue, r.symbol, r.timestamp, round(r.realtime_anomaly_score, 12), r.realtime_anomaly_flag) for r in df.collect())


@pytest.mark.parametrize("per_trigger", [1, N_FILES])
def test_stream_matches_batch(spark, tmp_path, per_trigger):
    rows = _deliveries()
    source = str(tmp_path / "landing")
    _write_files(spark, rows, source, N_FILES)
    causal_stream.run_causal_stream(spark, f"{source}/*", str(tmp_path / "sink"), str(tmp_path / "ck"), max_files_per_trigger=per_trigger)
    got = _rows_of(causal_stream.read_scored(spark, str(tmp_path / "sink")))
    expected = _batch_expected(spark, rows)
    assert got == expected and len(got) > 0


def test_stream_resumes_after_stop(spark, tmp_path):
    rows = _deliveries(seed=11)
    half = len(rows) // 2
    source = tmp_path / "landing"
    _write_files(spark, rows[:half], f"{source}/a", 2)
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    causal_stream.run_causal_stream(spark, f"{source}/*/*", sink, ck, max_files_per_trigger=1)
    _write_files(spark, rows[half:], f"{source}/b", 2)
    causal_stream.run_causal_stream(spark, f"{source}/*/*", sink, ck, max_files_per_trigger=1)
    got = _rows_of(causal_stream.read_scored(spark, sink))
    assert got == _batch_expected(spark, rows)
    assert len(got) == len({(v, s, t) for v, s, t, _, _ in got})


def test_scores_do_not_depend_on_the_files_of_the_table(spark, data_dir, tmp_path):
    candles = spark.read.parquet(f"{data_dir}/sf0.001/candles.parquet")
    candles.repartition(8, "timestamp").write.parquet(f"{tmp_path}/candles.parquet")
    whole = jobs.stream_causal_scores(spark, f"{data_dir}/sf0.001").collect()
    hashed = jobs.stream_causal_scores(spark, str(tmp_path), slice_rows=700).collect()
    assert len(whole) > 100 and sorted(map(tuple, whole)) == sorted(map(tuple, hashed))


def test_order_does_not_come_from_files(spark, tmp_path):
    """Every slice has several files, and all files bear the same time."""
    rows = _deliveries(seed=3)
    source, sink, ck = tmp_path / "arrivals", str(tmp_path / "sink"), str(tmp_path / "ck")
    candles = spark.createDataFrame(rows[::-1], CANDLE_SCHEMA).repartition(3)
    for n, part in enumerate(causal_stream.arrival_slices(candles, slice_rows=50), 1):
        part.repartition(4, "venue", "symbol", "timestamp").write.mode("append").parquet(str(source))
        for file in source.glob("*.parquet"):
            os.utime(file, (1_700_000_000, 1_700_000_000))
        causal_stream.run_causal_stream(spark, str(source), sink, ck)
    assert n > 2 and len(list(source.glob("*.parquet"))) > n
    assert _rows_of(causal_stream.read_scored(spark, sink)) == _batch_expected(spark, rows)


@pytest.mark.parametrize("late_minutes, slice_rows", [(0, 500_000), (3, 40), (3, 500_000), (30, 90)])
def test_late_bars_take_their_place_in_time(spark, tmp_path, late_minutes, slice_rows):
    """Made-up bars that arrive up to ten minutes late, some twice with other values."""
    rnd, start = random.Random(5), 1_735_689_600_000
    rows = []
    for venue, minutes in (("v1", range(0, 180)), ("v2", range(60, 150)), ("stops early", range(0, 70))):
        for i in minutes:
            for delay in [rnd.choice([0, 0, 0, 1, 2, 3, 10])] + [rnd.choice([1, 4, 9])] * (i % 9 == 0):
                price, at = 100 + rnd.random(), start + (i + delay) * 60_000 + rnd.choice([0, 0, 1, 59_000])
                rows.append((venue, "S", start + i * 60_000, price, price + 1, price - 1, None if i == 33 else price, float(rnd.randint(1, 9)), dt.datetime.fromtimestamp(at / 1000, dt.UTC)))
    candles = spark.createDataFrame(rows, CANDLE_SCHEMA).dropDuplicates(["venue", "timestamp", "received_at"])
    candles.write.parquet(str(tmp_path / "candles.parquet"))
    candles = spark.read.parquet(str(tmp_path / "candles.parquet"))
    known = causal_stream.deliveries_in_time(candles, late_minutes)
    expected = causal_anomalies(prepared_features(current_bars(known))).filter("realtime_anomaly_score is not null")
    got = jobs.stream_late_bar_scores(spark, str(tmp_path), late_minutes, slice_rows)
    assert _rows_of(got) == _rows_of(expected)
    assert late_minutes == 0 or got.count() > 50


@pytest.mark.parametrize("scorer", [causal_stream._score_group, causal_stream._score_waiting_group])
def test_long_groups_are_scored_quickly(scorer):
    """Half a year of made-up bars of one series; taken one at a time in Python they need many seconds."""

    class State:
        exists = False
        update = setTimeoutTimestamp = lambda self, value: None
        getCurrentWatermarkMs = lambda self: 2**60

    n = 260_000
    values = np.random.default_rng(1).uniform(1, 2, (5, n))
    minutes = np.arange(n) * 60_000
    rows = pd.DataFrame({"timestamp": minutes, "received_us": minutes * 1000, **dict(zip(("open", "high", "low", "close", "volume"), values))})
    begin = time.process_time()
    (scored,) = scorer(30)(("v", "S"), iter([rows]), State())
    assert len(scored) == n - 60 and time.process_time() - begin < 2


def test_more_series_need_no_more_slices(spark, monkeypatch):
    """Made-up bars: each series has 256 of them, one a minute."""
    monkeypatch.setattr(causal_stream, "SLICE_ROWS", 100)

    def slices(series):
        rows = spark.range(256 * series).selectExpr(
            "'v' as venue", f"string(id % {series}) as symbol", f"id div {series} * 60000 as timestamp",
            *[f"1d as {v}" for v in ("open", "high", "low", "close", "volume")], f"timestamp_micros(id div {series} * 60000000 + id) as received_at",
        )
        return len(list(causal_stream.arrival_slices(rows)))

    assert slices(3) == slices(30) == 2
