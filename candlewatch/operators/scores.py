"""Composite and causal anomaly scores.

The composite score scales three features against their minimum and maximum
over the last 30 feature rows (the current one included) and weights them
0.4 / 0.4 / 0.2.  The causal score compares each feature row with the
``lookback`` feature rows strictly before it, so it never reads a later bar and
can be computed the same way on a stream.  Both are row frames over the series
window of the feature table: no exchange beyond the feature table's own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewatch.functions.arith import finite_or_null, strictly_above
from candlewatch.operators.detectors import with_quantiles
from candlewatch.operators.features import preceding, trailing
from candlewatch.schema import SERIES_KEYS

# Scaled features of the composite score: (feature, scaled column, weight), summed in this order.
COMPOSITE_PARTS = (
    ("price_change_abs", "price_scaled", 0.4),
    ("volume_change_abs", "volume_scaled", 0.4),
    ("hl_spread", "spread_scaled", 0.2),
)
SCALE_ROWS = 30
SCALE_EPSILON = 1e-8

CAUSAL_LOOKBACK = 30
CAUSAL_EPSILON = 1e-8
CAUSAL_PRICE_WEIGHT = 0.6
CAUSAL_VOLUME_WEIGHT = 0.4
CAUSAL_DIVISOR = 5.0
CAUSAL_FLAG_THRESHOLD = 0.7

COMPOSITE_QUANTILE = 0.95


def with_scaled_features(features: DataFrame, keys: Sequence[str] = SERIES_KEYS, rows: int = SCALE_ROWS) -> DataFrame:
    """Add ``price_scaled``, ``volume_scaled``, ``spread_scaled``.

    ``(x - lo) / (hi - lo + 1e-8)`` with ``lo``/``hi`` the least/greatest *finite*
    value over the last ``rows`` feature rows; an infinite ``x`` scores ``+inf``
    and a frame without a finite value scores 0.
    """
    frame = trailing(keys, rows)
    bounds = []
    for col, name, _ in COMPOSITE_PARTS:
        x = finite_or_null(F.col(col))
        bounds += [F.min(x).over(frame).alias(f"_{name}_lo"), F.max(x).over(frame).alias(f"_{name}_hi")]
    with_bounds = features.select("*", *bounds)
    scaled = []
    for col, name, _ in COMPOSITE_PARTS:
        x, lo, hi = F.col(col), F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        value = F.when(lo.isNull(), F.lit(0.0)).otherwise(F.try_divide(x - lo, hi - lo + F.lit(SCALE_EPSILON)))
        scaled.append(F.coalesce(F.nanvl(value, F.lit(0.0)), F.lit(0.0)).alias(name))
    return with_bounds.select(*features.columns, *scaled)


def with_composite_score(features: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Add the scaled features and ``anomaly_score`` (weighted sum in fixed order)."""
    scaled = with_scaled_features(features, keys)
    score = None
    for _, name, weight in COMPOSITE_PARTS:
        term = F.col(name) * F.lit(weight)
        score = term if score is None else score + term
    return scaled.select("*", score.alias("anomaly_score"))


def mark_composite_anomalies(features: DataFrame, keys: Sequence[str] = SERIES_KEYS, q: float = COMPOSITE_QUANTILE) -> DataFrame:
    """Add ``anomaly_score``, ``composite_threshold`` (series quantile q) and ``composite_anomaly``."""
    return mark_high_scores(with_composite_score(features, keys), keys, q)


def score_level(q: float = COMPOSITE_QUANTILE) -> dict[str, tuple[str, float]]:
    """The quantile that :func:`mark_high_scores` needs."""
    return {"composite_threshold": ("anomaly_score", q)}


def mark_high_scores(scored: DataFrame, keys: Sequence[str] = SERIES_KEYS, q: float = COMPOSITE_QUANTILE, quantiles=with_quantiles) -> DataFrame:
    """Rows with an ``anomaly_score``, and whether it exceeds the series' own quantile q."""
    scored = quantiles(scored, score_level(q), keys)
    return scored.select("*", strictly_above(F.col("anomaly_score"), F.col("composite_threshold")).alias("composite_anomaly"))


def rolling_minmax_scale(features: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    out = with_scaled_features(features, keys)
    return out.select(*keys, "timestamp", *[name for _, name, _ in COMPOSITE_PARTS])


def composite_score(features: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    return with_composite_score(features, keys).select(*keys, "timestamp", "anomaly_score")


def composite_anomalies(features: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    return composite_listing(mark_composite_anomalies(features, keys), keys)


def composite_listing(marked: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    return marked.select(*keys, "timestamp", "row_idx", "anomaly_score", F.col("composite_threshold").alias("threshold"), F.col("composite_anomaly").alias("is_anomaly"))


def _check_lookback(lookback: int) -> None:
    if lookback < 2:
        raise ValueError("lookback must be at least 2 so that a sample deviation exists")


def with_trailing_baseline(features: DataFrame, keys: Sequence[str] = SERIES_KEYS, lookback: int = CAUSAL_LOOKBACK) -> DataFrame:
    """Add ``price_mean``, ``price_std``, ``volume_mean``, ``volume_std`` over the previous ``lookback`` feature rows.

    They are null for rows with ``row_idx < lookback``.
    """
    _check_lookback(lookback)
    frame = preceding(keys, lookback)
    ready = F.col("row_idx") >= lookback
    pca, vol = F.col("price_change_abs"), F.col("volume")
    return features.select(
        "*",
        F.when(ready, F.avg(pca).over(frame)).alias("price_mean"),
        F.when(ready, F.stddev_samp(pca).over(frame)).alias("price_std"),
        F.when(ready, F.avg(vol).over(frame)).alias("volume_mean"),
        F.when(ready, F.stddev_samp(vol).over(frame)).alias("volume_std"),
    )


def trailing_baseline(features: DataFrame, keys: Sequence[str] = SERIES_KEYS, lookback: int = CAUSAL_LOOKBACK) -> DataFrame:
    out = with_trailing_baseline(features, keys, lookback).filter(F.col("row_idx") >= lookback)
    return out.select(*keys, "timestamp", "price_mean", "price_std", "volume_mean", "volume_std")


def causal_score_expr(pca, volume, price_mean, price_std, volume_mean, volume_std):
    """``min(1, (0.6*z_price + 0.4*z_volume) / 5)``; 1 when the combination is NaN.

    ``least`` orders NaN above every number, so an undefined combination gives 1.
    """
    z_price = F.try_divide(F.abs(pca - price_mean), price_std + F.lit(CAUSAL_EPSILON))
    z_volume = F.try_divide(F.abs(volume - volume_mean), volume_std + F.lit(CAUSAL_EPSILON))
    combined = (z_price * F.lit(CAUSAL_PRICE_WEIGHT) + z_volume * F.lit(CAUSAL_VOLUME_WEIGHT)) / F.lit(CAUSAL_DIVISOR)
    return F.least(F.lit(1.0), combined)


def with_causal_score(features: DataFrame, keys: Sequence[str] = SERIES_KEYS, lookback: int = CAUSAL_LOOKBACK) -> DataFrame:
    """Add ``realtime_anomaly_score`` (null inside the lookback) and ``realtime_anomaly_flag``."""
    base = with_trailing_baseline(features, keys, lookback)
    score = causal_score_expr(
        F.col("price_change_abs"), F.col("volume"), F.col("price_mean"), F.col("price_std"), F.col("volume_mean"), F.col("volume_std")
    )
    out = base.select(*features.columns, F.when(F.col("row_idx") >= lookback, score).alias("realtime_anomaly_score"))
    return out.select("*", (F.col("realtime_anomaly_score") > F.lit(CAUSAL_FLAG_THRESHOLD)).alias("realtime_anomaly_flag"))


def causal_score(features: DataFrame, keys: Sequence[str] = SERIES_KEYS, lookback: int = CAUSAL_LOOKBACK) -> DataFrame:
    out = with_causal_score(features, keys, lookback)
    return out.select(*keys, "timestamp", "row_idx", "realtime_anomaly_score")


def causal_anomalies(features: DataFrame, keys: Sequence[str] = SERIES_KEYS, lookback: int = CAUSAL_LOOKBACK) -> DataFrame:
    out = with_causal_score(features, keys, lookback)
    return out.select(*keys, "timestamp", "row_idx", "realtime_anomaly_score", "realtime_anomaly_flag")
