"""Series worked on in pieces give what windows over whole series give."""

import os
import random

import pytest
from pyspark.sql import functions as F

from candlewatch.operators import detectors, features, pieces, selection
from candlewatch.plans import jobs
from candlewatch.sources.bars import current_bars

MINUTE, DAY = 60_000, 86_400_000


@pytest.fixture(scope="module")
def bars(spark, data_dir):
    """Real bars, and made-up ones with missing values and long gaps around the ends of days."""
    rng = random.Random(7)
    rows = []
    for day in (0, 1, 2, 5, 6, 40):
        for minute in range(0, 45 if day != 6 else 3):
            close = None if minute < 2 or rng.random() < 0.05 else 100 + rng.random()
            volume = None if rng.random() < 0.05 else float(rng.choice([0, 5, 7]))
            rows.append(("made up", "X", day * DAY + minute * MINUTE, 100.0, 102.0, 99.0, close, volume))
    # A series whose last known close lies more than a day back.
    rows += [("made up", "Y", d * DAY + m * MINUTE, 1.0, 2.0, 1.0, 1.5 if d == 0 else None, 3.0) for d in range(3) for m in range(40)]
    rows += [("made up", "Y", 3 * DAY + m * MINUTE, 1.0, 2.0, 1.0, 1.5 + m, 3.0 + m % 5) for m in range(80)]
    made_up = spark.createDataFrame(rows, "venue string, symbol string, timestamp long, open double, high double, low double, close double, volume double")
    return current_bars(spark.read.parquet(os.path.join(data_dir, "sf0.001", "candles.parquet"))).unionByName(made_up)


def same(left, right):
    assert left.columns == right.columns
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


@pytest.mark.parametrize("days", [1, 30])
def test_features(spark, bars, tmp_path, days):
    whole = features.prepared_features(bars)
    assert whole.filter("venue = 'made up'").groupBy("symbol").count().count() == 2
    same(pieces.prepared_features(bars, str(tmp_path), days=days), whole)


def test_only_wanted_features_are_stored(spark, bars, tmp_path):
    found = pieces.prepared_features(bars, str(tmp_path), days=1, columns=["price_change_abs"])
    same(found, features.prepared_features(bars).select(found.columns))
    assert found.columns == ["venue", "symbol", "timestamp", "price_change_abs", "row_idx"]
    assert set(spark.read.parquet(str(tmp_path / "pieces")).columns) == {*found.columns, pieces.PIECE}


def test_context_reaches_over_sparse_pieces(spark):
    days = [0, 1, 3, 4, 4, 9]
    rows = spark.createDataFrame([("v", "s", d * DAY + i, i) for i, d in enumerate(days)], "venue string, symbol string, timestamp long, n int")
    found = pieces.with_context(pieces.with_piece(rows, 1), 3)
    context = {r[0]: sorted(r[1]) for r in found.filter("_is_context").groupBy("_piece").agg(F.collect_list("n")).collect()}
    assert context == {1: [0], 3: [0, 1], 4: [0, 1, 2], 9: [2, 3, 4]}


def test_only_long_series_are_cut(spark, bars, tmp_path, monkeypatch):
    """With pieces of 150 bars some series are longer than a piece and others are not."""
    bars.withColumn("received_at", F.timestamp_millis("timestamp")).write.parquet(str(tmp_path / "candles.parquet"))
    monkeypatch.setattr(pieces, "BARS_A_DAY", 150)
    cut, in_pieces = [], pieces.prepared_features
    monkeypatch.setattr(pieces, "prepared_features", lambda rows, *args, **options: cut.append(rows) or in_pieces(rows, *args, **options))
    same(jobs.long_series_counts(spark, str(tmp_path), piece_days=1), jobs.method_counts(spark, str(tmp_path)))
    sizes = {(r.venue, r.symbol): r["count"] for r in bars.groupBy("venue", "symbol").count().collect()}
    found = {(r.venue, r.symbol) for r in cut[0].select("venue", "symbol").distinct().collect()}
    assert found == {series for series, n in sizes.items() if n > 150} and len(found) < len(sizes)


def test_quantiles_of_a_long_series(spark, tmp_path):
    """One series of far more values than a sketch keeps, half of them equal, beside short and empty ones."""
    n = 60_000
    value = F.when(F.col("id") % 2 == 0, F.lit(1.0)).when(F.col("id") % 101 == 0, F.lit(float("inf"))).otherwise(F.xxhash64("id") / 1e15)
    long = spark.range(n).select(F.lit("long").alias("venue"), F.lit("s").alias("symbol"), value.alias("x"))
    short = spark.createDataFrame([("one", "s", 5.0), ("two", "s", 1.0), ("two", "s", 4.0), ("none", "s", None)], long.schema)
    long.union(short).repartition(6).write.parquet(str(tmp_path / "values"))
    rows = spark.read.parquet(str(tmp_path / "values"))
    wanted = {f"q{round(q * 1e4)}": ("x", q) for q in (0.0, 0.0002, 0.1, 0.25, 0.49, 0.5, 0.7501, 0.95, 1.0)} | {"quartiles": ("x", [0.25, 0.75])}
    same(selection.with_selected_quantiles(rows, wanted), detectors.with_quantiles(rows, wanted))


def test_a_cluster_over_several_pieces(spark, tmp_path):
    """Made-up price changes, one row a day: high on days 2 to 5, on day 7, and from day 9 to the end."""
    high = {2, 3, 4, 5, 7, 9, 10, 11}
    rows = [("v", "s", day * DAY, day, 5.0 if day in high else 1.0) for day in range(12)] + [("v", "calm", 0, 0, 1.0)]
    spark.createDataFrame(rows, "venue string, symbol string, timestamp long, row_idx long, price_change_abs double").write.parquet(str(tmp_path / "rows"))
    table = spark.read.parquet(str(tmp_path / "rows"))
    found = lambda name, **options: sorted((r.symbol, r.start_idx, r.end_idx, r.start_time, r.end_time, r.n_bars) for r in pieces.volatility_clusters(table, str(tmp_path / name), 0.2, days=1, **options).collect())
    assert found("closed") == [("s", 2, 5, 2 * DAY, 5 * DAY, 4)]
    assert found("open", include_open=True) == [("s", 2, 5, 2 * DAY, 5 * DAY, 4), ("s", 9, 11, 9 * DAY, 11 * DAY, 3)]
