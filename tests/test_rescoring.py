"""Scores renewed after a delivery equal those of a full run, and rows out of its reach are left alone."""

import random

import pytest
from pyspark.sql import functions as F

from candlewatch.operators.features import prepared_features
from candlewatch.operators.rescoring import rescored, score_table
from candlewatch.plans import jobs

BARS = "venue string, symbol string, timestamp long, open double, high double, low double, close double, volume double"


def made_up(rng, symbol, minute):
    """A made-up bar, some of them without a close or volume and some without any trade."""
    close = None if rng.random() < 0.02 else 100 + rng.random()
    volume = None if rng.random() < 0.02 else float(rng.choice([0, 3, 5, 8, 9, 11, 12]) if rng.random() < 0.1 else rng.randint(1, 99))
    return ("v", symbol, minute * 60_000, 100.0, 102.0, 99.0, close, volume)


@pytest.mark.parametrize("seed", [1, 2])
def test_equal_to_a_full_run(spark, tmp_path, seed):
    rng = random.Random(seed)
    before = {(s, m): made_up(rng, s, m) for s, n in (("revised", 900), ("first", 400), ("grows", 300), ("same", 200), ("short", 20)) for m in range(n) if rng.random() < 0.97}
    changes = [("revised", m) for m in (300, 301, 310)] + [("first", 0), ("first", 2), ("short", 5)]
    changes += [("grows", m) for m in (250, *range(300, 340))] + [("new", m) for m in range(120)]
    after = before | {(s, m): made_up(rng, s, m) for s, m in changes}
    # The bar before a revised one has no values, so carried-forward ones come from further back.
    before["revised", 299] = after["revised", 299] = ("v", "revised", 299 * 60_000, 1.0, 1.0, 1.0, None, None)
    old, new = (spark.createDataFrame(list(rows.values()), BARS) for rows in (before, after))
    score_table(prepared_features(old)).write.parquet(str(tmp_path / "scores"))
    changed = spark.createDataFrame([("v", s, m * 60_000) for s, m in changes], "venue string, symbol string, timestamp long")
    got = rescored(spark.read.parquet(str(tmp_path / "scores")), new, changed, str(tmp_path)).cache()
    full = score_table(prepared_features(new))
    assert got.drop("rescored").exceptAll(full).count() == 0 and got.count() == full.count() > 500
    # The bars are searched in a stored copy that holds the changed series only.
    searched = spark.read.parquet(str(tmp_path / "searched_bars"))
    assert {r.symbol for r in searched.select("symbol").distinct().collect()} == {s for s, _ in changes}
    again = {r.symbol: (r.low, r.high) for r in got.filter("rescored").groupBy("symbol").agg(F.min("timestamp").alias("low"), F.max("timestamp").alias("high")).collect()}
    assert "same" not in again and "new" in again
    assert again["revised"][0] >= 300 * 60_000 and again["revised"][1] < 700 * 60_000


def test_last_delivery_of_the_candles(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    got = jobs.causal_rescore(spark, tables).cache()
    full = jobs.causal_anomalies(spark, tables)
    assert got.select(full.columns).exceptAll(full).count() == 0 and got.count() == full.count()
    assert 0 < got.filter("rescored").count() < got.count() / 2
