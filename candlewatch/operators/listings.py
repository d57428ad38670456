"""Latest and highest rows per series, for anomaly listings and scatter views.

All listings are top-k per group with ``row_number`` over a window, which Spark
plans as ``WindowGroupLimit``: a task keeps at most k rows of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewatch.functions.ranking import top_k
from candlewatch.functions.timefmt import datetime_label, time_label
from candlewatch.operators.detectors import iqr_outliers, percentile_long
from candlewatch.operators.patterns import volatility_clusters
from candlewatch.operators.scores import with_causal_score, with_composite_score
from candlewatch.schema import SERIES_KEYS

CHANGE_SAMPLE_SEED = 42


def recent_outliers(features: DataFrame, k: int = 5, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Per series and column: the ``k`` latest interquartile outliers, newest first."""
    flagged = iqr_outliers(features, keys=keys).filter(F.col("is_outlier"))
    top = top_k(flagged, [*keys, "column"], [F.col("timestamp").desc()], k)
    return top.select(*keys, "column", "rank", "timestamp", datetime_label(F.col("timestamp")).alias("datetime_label"), "value")


def recent_percentile_anomalies(features: DataFrame, p: float = 95, k: int = 3, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Per series and feature: the ``k`` latest percentile anomalies, newest first."""
    flagged = percentile_long(features, p, keys=keys).filter(F.col("is_anomaly"))
    top = top_k(flagged, [*keys, "feature"], [F.col("timestamp").desc()], k)
    return top.select(*keys, "feature", "rank", "timestamp", datetime_label(F.col("timestamp")).alias("datetime_label"))


def top_composite_scores(features: DataFrame, k: int = 5, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Per series: the ``k`` highest composite scores (earlier bar first on ties), flagged or not."""
    scored = with_composite_score(features, keys)
    top = top_k(scored, keys, [F.col("anomaly_score").desc(), F.col("timestamp").asc()], k)
    return top.select(
        *keys, "rank", "timestamp", datetime_label(F.col("timestamp")).alias("datetime_label"), "anomaly_score", "price_change_abs", "volume_change_abs"
    )


def recent_clusters(features: DataFrame, q: float = 0.9, k: int = 3, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Per series: the ``k`` latest volatility clusters, with time-of-day labels and length."""
    clusters = volatility_clusters(features, q, keys=keys)
    top = top_k(clusters, keys, [F.col("start_idx").desc()], k)
    return top.select(
        *keys, "rank", "start_idx", "end_idx",
        time_label(F.col("start_time")).alias("start_label"), time_label(F.col("end_time")).alias("end_label"), "n_bars",
    )


def recent_causal_anomalies(features: DataFrame, k: int = 5, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Per series: the ``k`` latest causal anomalies with their score."""
    flagged = with_causal_score(features, keys).filter(F.col("realtime_anomaly_flag"))
    top = top_k(flagged, keys, [F.col("timestamp").desc()], k)
    return top.select(*keys, "rank", "timestamp", datetime_label(F.col("timestamp")).alias("datetime_label"), "realtime_anomaly_score")


def change_sample(features: DataFrame, n: int = 500, seed: int = CHANGE_SAMPLE_SEED, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Per series: ``min(n, rows)`` distinct feature rows drawn without replacement.

    Rows are ordered by a seeded hash of their key, so the draw repeats for the
    same seed and differs between seeds; it is a bounded top-k per group.
    """
    draw = F.xxhash64(F.lit(seed), *[F.col(c) for c in keys], F.col("timestamp"))
    ordered = features.withColumn("_draw", draw)
    top = top_k(ordered, keys, [F.col("_draw").asc(), F.col("timestamp").asc()], n, rank_col="_rank")
    return top.select(*keys, "timestamp", "price_change_abs", "volume_change_abs")
