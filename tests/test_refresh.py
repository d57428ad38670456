"""Results that follow the deliveries: counts per series and versions of the bar table."""

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F
from candlewatch.operators.features import prepared_features
from candlewatch.plans import jobs
from candlewatch.sources.bars import current_bars
from candlewatch.sources.versions import VersionedDataset


def cut(spark, source, target, until):
    candles = spark.read.parquet(f"{source}/candles.parquet").filter(F.col("received_at") < F.lit(until))
    candles.write.mode("overwrite").parquet(f"{target}/candles.parquet")
    return target


def test_deliveries_in_one_run_or_several(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.01"
    whole = jobs.delivery_refresh(spark, tables)
    rows = {(r.delivered_on, r.venue, r.symbol): r for r in whole.collect()}
    assert len(rows) == whole.count() > 50

    # The last row of a series is its row in the ranking over everything.
    ranked = {(r.venue, r.symbol): r for r in jobs.anomaly_ranking_run(spark, tables).collect()}
    shared = [c for c in whole.columns if c not in ("delivered_on", "previous_total")]
    last = {}
    for key in sorted(rows):
        assert rows[key].previous_total == (last[key[1:]].total if key[1:] in last else None)
        last[key[1:]] = rows[key]
    assert {k: [r[c] for c in shared] for k, r in last.items()} == {k: [r[c] for c in shared] for k, r in ranked.items()}

    # The same in steps, one of them repeated; each step knows only what had been delivered by then.
    results = str(tmp_path / "results")
    for n, until in enumerate((dt.datetime(2025, 2, 20), dt.datetime(2025, 2, 20), dt.datetime(2025, 5, 3), dt.datetime(2030, 1, 1))):
        step = jobs.delivery_refresh(spark, cut(spark, tables, str(tmp_path / f"step{n}"), until), results_dir=results)
        so_far = {key: r for key, r in rows.items() if key[0] < until.date()}
        assert {(r.delivered_on, r.venue, r.symbol): r for r in step.collect()} == so_far


def invented_deliveries(days=6, bars=150):
    """Candles made up for the test: gaps, zeros, infinite values, and bars that come late or are revised."""
    rng, rows, price = random.Random(5), [], 100.0
    for day in range(days):
        for minute in range(bars):
            price *= 1 + rng.gauss(0, 0.002) * (20 if rng.random() < 0.02 else 1)
            volume = rng.choice([0.0, None, float("inf")]) if rng.random() < 0.01 else rng.expovariate(0.1)
            close = rng.choice([None, 0.0]) if rng.random() < 0.005 else price
            at = dt.datetime(2025, 3, 1 + day, 1) + dt.timedelta(minutes=minute)
            row = ("v", "S", (day * bars + minute) * 60000, price, price * 1.001, price * 0.999, close, volume)
            late = rng.random() < 0.02
            rows.append((*row, at + dt.timedelta(days=late)))
            if rng.random() < 0.02:
                rows.append((*row[:6], price * 1.01, 5.0, at + dt.timedelta(days=rng.randrange(3), hours=5)))
    return rows + [("v", "S", None, 1.0, 1.0, 1.0, 1.0, 1.0, dt.datetime(2025, 3, 3))]


def test_versions_of_the_bar_table(spark, data_dir, tmp_path):
    tables, table = f"{data_dir}/sf0.001", str(tmp_path / "bars")
    rows = jobs.bar_table_versions(spark, tables, keep=2, table_dir=table).orderBy("version").collect()
    candles = spark.read.parquet(f"{tables}/candles.parquet")
    assert [r.version for r in rows] == list(range(1, len(rows) + 1)) and len(rows) > 2
    assert [r.readable for r in rows] == [r.version > len(rows) - 2 for r in rows]
    before, keys = {}, ("venue", "symbol", "timestamp")
    for r in rows:
        received = candles.filter(F.col("received_at") < F.add_months(F.lit(r.month), 1))
        now = {tuple(x)[:3]: x[3] for x in received.groupBy(*keys).agg(F.max("received_at")).collect()}
        assert (r.n_bars, r.new_bars) == (len(now), len(now.keys() - before.keys()))
        assert r.revised_bars == sum(at > before[key] for key, at in now.items() if key in before)
        before = now
    newest = spark.read.parquet(VersionedDataset(spark, table).path()).drop("change")
    current = jobs.candle_upsert(spark, tables)
    assert newest.exceptAll(current.select(newest.columns)).count() == 0 and newest.count() == current.count()
    # The same deliveries again change nothing.
    again = jobs.bar_table_versions(spark, tables, keep=2, table_dir=table).collect()
    assert {(r.n_bars, r.new_bars, r.revised_bars) for r in again} == {(rows[-1].n_bars, 0, 0)}
