"""Detectors, scores and profiles on made-up feature rows small enough to work out by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from candlewatch.functions import timefmt
from candlewatch.operators import detectors, listings, scores
from candlewatch.sources.bars import complete_rows


def _features(spark, **columns):
    rows = [("v", "S", i * 60000, i, *map(float, values)) for i, values in enumerate(zip(*columns.values()))]
    schema = "venue string, symbol string, timestamp long, row_idx long, " + ", ".join(f"{c} double" for c in columns)
    return spark.createDataFrame(rows, schema)


def _flagged(df, flag, value="value"):
    return [r[value] for r in df.filter(flag).collect()]


def test_zscore_is_strict_and_infinity_flags_nothing(spark):
    # Mean 1 and deviation sqrt(11): 11 lies 3.015 deviations away.
    frame = _features(spark, x=[0] * 10 + [11], y=[0] * 10 + [math.inf], z=[5] * 11)
    assert _flagged(detectors.zscore_outliers(frame, ("x", "y", "z")), "is_outlier") == [11.0]
    assert _flagged(detectors.zscore_outliers(frame, ("x",), z=3.02), "is_outlier") == []


def test_quartile_fence_is_strict(spark):
    # Quartiles 2 and 4 in each column, so the upper fence is 7.
    frame = _features(spark, on=[1, 2, 3, 4, 7], over=[1, 2, 3, 4, 7.5], endless=[1, 2, 3, 4, math.inf])
    assert sorted(_flagged(detectors.iqr_outliers(frame, ("on", "over", "endless")), "is_outlier")) == [7.5, math.inf]


def test_percentile_interpolates(spark):
    rows = detectors.percentile_long(_features(spark, x=range(11)), 95, ("x",))
    assert _flagged(rows, "is_anomaly") == [10.0] and rows.first().threshold == pytest.approx(9.5)


def test_volatility_threshold(spark):
    # Mean 2 and deviation sqrt(11) for the price column; the volume column never varies.
    frame = _features(spark, price_volatility_5m=[1] * 10 + [12], volume_std_5m=[3] * 11)
    last = detectors.volatility_long(frame, windows=(5,)).orderBy("row_idx").collect()[-1]
    assert last.price_threshold == pytest.approx(2 + 2.5 * math.sqrt(11))
    assert (last.price_flag, last.volume_flag, last.joint_flag) == (True, False, False)


def _rows(df, *columns, order="rank"):
    return [tuple(r) for r in df.orderBy(order).select(*columns).collect()]


def test_latest_outliers_and_percentile_anomalies(spark):
    flat = [1] * 26
    frame = _features(spark, price_change_abs=[1] * 20 + [5, 6, 7, 8, 9, 10], volume_change_abs=flat, hl_spread=flat, turnover_change=flat)
    got = _rows(listings.recent_outliers(frame), "column", "rank", "datetime_label", "value")
    assert got == [("price_change_abs", 1 + i, f"1970-01-01 00:{25 - i}:00", 10.0 - i) for i in range(5)]
    # The 90th percentile lies between 7 and 8.
    got = _rows(listings.recent_percentile_anomalies(frame, 90, 2), "feature", "rank", "datetime_label")
    assert got == [("price_change_abs", 1, "1970-01-01 00:25:00"), ("price_change_abs", 2, "1970-01-01 00:24:00")]


def test_latest_cluster(spark):
    frame = _features(spark, price_change_abs=[0, 5, 5, 5, 0, 5, 5, 5, 5, 0, 5, 5, 5])
    columns = ("rank", "start_idx", "end_idx", "start_label", "end_label", "n_bars")
    assert _rows(listings.recent_clusters(frame, 0.2, 1), *columns) == [(1, 5, 8, "00:05:00", "00:08:00", 4)]


def test_times_before_and_after_the_epoch(spark):
    times = spark.createDataFrame([(-1,), (1_735_689_599_999,)], "t long")
    t = F.col("t")
    got = times.select(timefmt.hour_of_day(t), timefmt.datetime_label(t), timefmt.time_label(t), F.unix_micros(timefmt.utc_datetime(t))).collect()
    assert [tuple(r) for r in got] == [(23, "1969-12-31 23:59:59", "23:59:59", -1000), (23, "2024-12-31 23:59:59", "23:59:59", 1_735_689_599_999_000)]


def test_complete_rows_keep_infinities(spark):
    rows = [("ok", 1.0), ("endless", math.inf), ("nan", math.nan), ("null", None), (None, 1.0)]
    assert {r.k for r in complete_rows(spark.createDataFrame(rows, "k string, x double")).collect()} == {"ok", "endless"}
