"""Alerts, their follow-up and longer bars: small worked cases and laws that tie the results to each other."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candlewatch.operators import rollup
from candlewatch.plans import jobs
from candlewatch.schema import METHODS

BARS = "venue string, symbol string, timestamp long, open double, high double, low double, close double, volume double"


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def stored_features(spark, tables, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("features") / "table")
    jobs.prepared_features(spark, tables, output_dir=folder)
    return folder


def test_rollup_skips_missing_values_one_by_one(spark):
    # Made-up bars: two fall into minutes 0 to 4, one into minutes 5 to 9; one value of each kind is missing.
    rows = [("v", "S", 60000, None, 3.0, 1.0, 2.0, 5.0), ("v", "S", 240000, 2.5, 2.8, None, None, 7.0), ("v", "S", 300000, None, 1.0, 1.0, 1.0, None)]
    got = rollup.bar_rollup(spark.createDataFrame(rows, BARS), [5, 15]).orderBy("interval_minutes", "start").collect()
    assert [tuple(r)[2:] for r in got] == [
        (5, 0, 2.5, 3.0, 1.0, 2.0, 12.0, 2),
        (5, 300000, None, 1.0, 1.0, 1.0, None, 1),
        (15, 0, 2.5, 3.0, 1.0, 1.0, 12.0, 3),
    ]


def test_audit_keeps_exactly_the_current_alerts(spark, tables, stored_features):
    audit = {(r.venue, r.symbol, r.timestamp) for r in jobs.alert_revision_audit(spark, tables).filter("outcome <> 'retracted'").collect()}
    flagged = jobs.causal_anomalies(spark, tables, features_dir=stored_features).filter("realtime_anomaly_flag")
    assert audit == {(r.venue, r.symbol, r.timestamp) for r in flagged.collect()} and audit


def test_minutes_add_up_to_the_series(spark, tables, stored_features):
    minutes = jobs.market_wide_anomalies(spark, tables, stored_features).agg(F.sum("scored_series"), F.sum("flagged_series")).first()
    series = jobs.causal_summary(spark, tables, stored_features).agg(F.sum("scored_rows"), F.sum("anomaly_count")).first()
    assert tuple(minutes) == tuple(series) and minutes[1] > 0


def test_events_agree_with_the_method_totals(spark, tables, stored_features):
    events = jobs.anomaly_event_table(spark, tables, stored_features)
    got = events.agg(*[F.count_if(m).alias(m) for m in METHODS], F.min("n_methods").alias("low"), F.max("n_methods").alias("high")).first()
    counts = jobs.overall_ranking(spark, tables, stored_features).agg(*[F.sum(m).alias(m) for m in METHODS]).first()
    assert got.composite == counts.composite > 0 and got.realtime == counts.realtime > 0
    assert all(0 < got[m] <= counts[m] for m in ("iqr", "volatility", "percentile")) and 1 <= got.low <= got.high <= 5


def test_parameters_change_the_result(spark, tables, stored_features):
    def flags(job, column="is_anomaly", **options):
        return job(spark, tables, features_dir=stored_features, **options).filter(column).count()

    assert flags(jobs.iqr_outliers, "is_outlier", k=3.0) < flags(jobs.iqr_outliers, "is_outlier")
    assert flags(jobs.percentile_anomalies, p=99) < flags(jobs.percentile_anomalies)
    assert flags(jobs.price_volatility_anomalies, k=1.0) > flags(jobs.price_volatility_anomalies)
    assert jobs.score_histogram(spark, tables, bins=4, features_dir=stored_features).agg(F.max("bin")).first()[0] == 4
