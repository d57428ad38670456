"""Hand-worked cases, brute-force comparisons and properties of the feature, score, cluster and ranking operators."""

from __future__ import annotations

import math
import random
import statistics

import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlewatch.functions.arith import ratio
from candlewatch.functions.joins import join_reference
from candlewatch.functions.ranking import rank_rows
from candlewatch.operators import detectors, listings, scores
from candlewatch.operators.features import prepared_features
from candlewatch.schema import FEATURE_VALUE_COLUMNS

BAR_SCHEMA = "venue string, symbol string, timestamp bigint, open double, high double, low double, close double, volume double"
VALUE_COLUMNS = [c for c in FEATURE_VALUE_COLUMNS if c not in ("timestamp", "datetime")]


def _series(venue, symbol, n, seed, zero_volume_at=(), null_close_at=()):
    """Made-up one-minute bars for the tests: a random walk with chosen zero volumes and missing closes."""
    rnd = random.Random(seed)
    price, rows = 100.0, []
    for i in range(n):
        price *= 1 + rnd.gauss(0, 0.01)
        vol = 0.0 if i in zero_volume_at else abs(rnd.gauss(100, 30)) + 1
        close = None if i in null_close_at else price
        rows.append((venue, symbol, i * 60000, price, price * 1.01, price * 0.99, close, vol))
    return rows


def _bars(spark, rows, partitions=3):
    return spark.createDataFrame(rows, BAR_SCHEMA).repartition(partitions)


def _pandas_features(rows):
    """The feature table computed with pandas primitives (forward fill, pct change, full rolling windows)."""
    cols = ["venue", "symbol", "timestamp", "open", "high", "low", "close", "volume"]
    out = []
    for _, g in pd.DataFrame(rows, columns=cols).groupby(["venue", "symbol"]):
        g = g.sort_values("timestamp").reset_index(drop=True)
        close_f, volume_f = g["close"].ffill(), g["volume"].ffill()
        turnover = g["close"] * g["volume"]
        turnover_f = turnover.ffill()
        f = g.copy()
        f["price_change"] = close_f / close_f.shift() - 1
        f["price_change_abs"] = f["price_change"].abs()
        f["hl_spread"] = (g["high"] - g["low"]) / g["close"]
        f["volume_change"] = volume_f / volume_f.shift() - 1
        f["volume_change_abs"] = f["volume_change"].abs()
        f["turnover"] = turnover
        f["turnover_change"] = turnover_f / turnover_f.shift() - 1
        for n in (5, 15, 30):
            f[f"price_volatility_{n}m"] = f["price_change"].rolling(n).std()
            f[f"volume_ma_{n}m"] = g["volume"].rolling(n).mean()
            f[f"volume_std_{n}m"] = g["volume"].rolling(n).std()
        f = f.dropna().reset_index(drop=True)
        f["row_idx"] = range(len(f))
        out.append(f)
    return pd.concat(out, ignore_index=True)


def _close(a, b, rel=1e-9):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return a is None and (b is None or math.isnan(b))
    if math.isinf(a) or math.isinf(b):
        return a == b
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)


def test_features_match_pandas(spark):
    # Made-up bars: two zero volumes in a row (a 0/0 change, then an infinite one) and a missing close.
    rows = _series("v", "A", 120, 1, zero_volume_at=(50, 51), null_close_at=(70,)) + _series("v", "B", 45, 2)
    got = prepared_features(_bars(spark, rows)).toPandas().sort_values(["symbol", "timestamp"]).reset_index(drop=True)
    want = _pandas_features(rows)
    assert len(got) == len(want)
    assert list(got["timestamp"]) == list(want["timestamp"])
    assert list(got["row_idx"]) == list(want["row_idx"])
    for c in VALUE_COLUMNS:
        bad = [(i, a, b) for i, (a, b) in enumerate(zip(got[c], want[c])) if not _close(float(a), float(b))]
        assert not bad, (c, bad[:3])
    a = got[got.symbol == "A"].set_index("timestamp")
    # First zero volume: a finite change of -1; second: 0/0, so the bar is dropped; the next bar: +inf, kept.
    assert a.loc[50 * 60000, "volume_change"] == -1.0
    assert 51 * 60000 not in a.index
    assert math.isinf(a.loc[52 * 60000, "volume_change"])
    # A missing close costs only its own bar.
    assert 70 * 60000 not in a.index and 71 * 60000 in a.index


def test_causal_score_matches_replay(spark):
    rows = _series("v", "A", 160, 3, zero_volume_at=(90,))
    feats = prepared_features(_bars(spark, rows))
    got = {r.timestamp: r.realtime_anomaly_score for r in scores.causal_score(feats).collect()}
    table = feats.orderBy("row_idx").collect()
    for i, r in enumerate(table):
        if i < 30:
            assert got[r.timestamp] is None
            continue
        prev = table[i - 30:i]
        pca = [p.price_change_abs for p in prev]
        vol = [p.volume for p in prev]
        z_p = abs(r.price_change_abs - statistics.fmean(pca)) / (statistics.stdev(pca) + 1e-8)
        z_v = abs(r.volume - statistics.fmean(vol)) / (statistics.stdev(vol) + 1e-8)
        want = min(1.0, (0.6 * z_p + 0.4 * z_v) / 5)
        assert math.isclose(got[r.timestamp], want, rel_tol=1e-9), (i, got[r.timestamp], want)
        assert 0.0 <= got[r.timestamp] <= 1.0


def test_earlier_scores_do_not_change_when_bars_are_appended(spark):
    rows = _series("v", "A", 150, 4)
    short = scores.with_composite_score(scores.with_causal_score(prepared_features(_bars(spark, rows[:100]))))
    long = scores.with_composite_score(scores.with_causal_score(prepared_features(_bars(spark, rows))))
    cols = ["timestamp", "anomaly_score", "realtime_anomaly_score"]
    a = {r.timestamp: r for r in short.select(cols).collect()}
    b = {r.timestamp: r for r in long.select(cols).filter(F.col("timestamp") < 100 * 60000).collect()}
    assert a.keys() == b.keys()
    for t in a:
        assert _close(a[t].anomaly_score, b[t].anomaly_score) and _close(a[t].realtime_anomaly_score, b[t].realtime_anomaly_score)


def test_order_partitioning_and_other_series_do_not_matter(spark):
    a = _series("v", "A", 90, 5)
    b = _series("w", "A", 90, 6)
    shuffled = list(a + b)
    random.Random(0).shuffle(shuffled)
    alone = prepared_features(_bars(spark, a, 1)).orderBy("timestamp").collect()
    mixed = prepared_features(_bars(spark, shuffled, 7)).filter("venue = 'v'").orderBy("timestamp").collect()
    assert [tuple(r) for r in alone] == [tuple(r) for r in mixed]


def _cluster_features(spark, n, high_at):
    """Made-up feature rows: calm bars at 0.01 and chosen high-volatility bars at 1.0 and above."""
    rows = [("v", "A", i * 60000, i, 1.0 + i / 100 if i in high_at else 0.01) for i in range(n)]
    return spark.createDataFrame(rows, "venue string, symbol string, timestamp bigint, row_idx bigint, price_change_abs double")


def test_rank_rows_matches_a_full_sort(spark):
    rnd = random.Random(9)
    rows = [(i, rnd.choice("abc"), rnd.randint(0, 20)) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, g string, v int")
    got = rank_rows(df, [F.col("v").desc(), F.col("id").asc()], group_cols=["g"], num_partitions=5)
    got = {(r.g, r.id): r["rank"] for r in got.collect()}
    want = {}
    for g in "abc":
        ordered = sorted((r for r in rows if r[1] == g), key=lambda r: (-r[2], r[0]))
        want.update({(g, r[0]): k + 1 for k, r in enumerate(ordered)})
    assert got == want


def test_ranks_are_consecutive_over_many_partitions(spark):
    rows = spark.range(300_000, numPartitions=8).select("id", F.xxhash64("id").alias("v"), F.sha2(F.col("id").cast("string"), 256).alias("payload"))
    ranked = rank_rows(rows, [F.col("v").asc()], num_partitions=5).toPandas().sort_values("v")
    assert ranked["rank"].tolist() == list(range(1, 300_001))


def test_ratio_with_null_and_zero(spark):
    rows = spark.createDataFrame([(1.0, None), (1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (None, 0.0), (3.0, 2.0)], "a double, b double")
    got = [r[0] for r in rows.select(ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [None, float("inf"), float("-inf"), None, None, 1.5]


def test_change_sample_is_bounded_distinct_and_repeatable(spark):
    rows = _series("v", "A", 700, 10) + _series("v", "B", 100, 11) + _series("v", "C", 20, 12)
    feats = prepared_features(_bars(spark, rows))
    sizes = {r.symbol: r["count"] for r in feats.groupBy("symbol").count().collect()}
    first = listings.change_sample(feats)
    again = listings.change_sample(prepared_features(_bars(spark, list(reversed(rows)), 5)))
    got = first.groupBy("symbol").agg(F.count("*").alias("n"), F.countDistinct("timestamp").alias("d")).collect()
    assert {r.symbol: r.n for r in got} == {s: min(500, n) for s, n in sizes.items() if n}
    assert all(r.n == r.d for r in got)
    assert first.join(feats, ["venue", "symbol", "timestamp"], "left_anti").count() == 0
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    other_seed = listings.change_sample(feats, seed=7).filter("symbol = 'A'").select("timestamp").collect()
    assert {r.timestamp for r in other_seed} != {r.timestamp for r in first.filter("symbol = 'A'").select("timestamp").collect()}


def test_approx_percentile_threshold_is_within_its_rank_error(spark):
    rows = _series("v", "A", 1500, 13)
    feats = prepared_features(_bars(spark, rows))
    accuracy = 50
    got = detectors.approx_percentile_anomalies(feats, accuracy=accuracy)
    n = feats.count()
    for feature in detectors.PERCENTILE_FEATURES:
        values = sorted(r[0] for r in feats.select(feature).collect())
        thr = got.filter(F.col("feature") == feature).select("threshold").first()[0]
        rank = sum(1 for v in values if v <= thr)
        assert abs(rank - 0.95 * n) <= n / accuracy + 1, (feature, rank, n)
        flagged = got.filter((F.col("feature") == feature) & F.col("is_anomaly")).count()
        assert flagged == sum(1 for v in values if v > thr)


def test_reference_join_without_broadcast_gives_the_same_rows(spark):
    facts = spark.createDataFrame([("a", 1), ("b", 2), ("z", 3)], "venue string, x int")
    ref = spark.createDataFrame([("a", "UTC"), ("b", "Asia/Seoul")], "venue string, zone string")
    small = sorted(map(tuple, join_reference(facts, ref, ["venue"]).collect()), key=str)
    big = sorted(map(tuple, join_reference(facts, ref, ["venue"], max_rows=0).collect()), key=str)
    assert small == big == sorted([("a", 1, "UTC"), ("b", 2, "Asia/Seoul"), ("z", 3, None)], key=str)


@pytest.mark.parametrize("lookback", [0, 1])
def test_lookback_below_two_is_rejected(spark, lookback):
    feats = prepared_features(_bars(spark, _series("v", "A", 40, 14)))
    with pytest.raises(ValueError):
        scores.causal_score(feats, lookback=lookback)


def test_gap_report_adds_up_to_the_audit(spark, data_dir):
    import os

    from candlewatch.plans import jobs

    tables = os.path.join(data_dir, "sf0.001")
    gaps = jobs.gap_report(spark, tables).groupBy("venue", "symbol").agg(F.sum("missing_minutes").alias("g"), F.min("missing_minutes").alias("m"))
    audit = jobs.bar_quality_audit(spark, tables).select("venue", "symbol", "gap_minutes")
    rows = audit.join(gaps, ["venue", "symbol"], "left").collect()
    assert any(r.g for r in rows)
    assert all((r.g or 0) == r.gap_minutes and (r.m is None or r.m >= 1) for r in rows)
