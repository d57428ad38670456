"""Anomaly detectors over the prepared feature table.

Each detector has a *wide* form that adds threshold and flag columns to the
feature rows, and a *long* form with one row per feature row and column (or
window, or feature) as the listings and summaries need.  Thresholds are
whole-series statistics computed as window aggregates partitioned by the series
key: the feature table is already hash-partitioned and sorted on that key, so a
threshold costs no extra exchange and no join.

Tests are strict (a value equal to its threshold is not flagged) and an
undefined threshold (null or NaN) flags nothing.  Quantiles are exact and
interpolate linearly between order statistics at position ``q * (n - 1)``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewatch.functions.arith import is_finite, strictly_above, strictly_below
from candlewatch.operators.features import series_scope
from candlewatch.schema import ROLLING_WINDOWS, SERIES_KEYS

# Columns tested by the outlier detectors by default.
OUTLIER_COLUMNS = ("price_change_abs", "volume_change_abs")
# Features tested against their own percentile (turnover_change is signed).
PERCENTILE_FEATURES = ("price_change_abs", "volume_change_abs", "hl_spread", "turnover_change")

OUTLIER_METHODS = ("iqr", "zscore")


def series_quantile(x: Column, q, keys: Sequence[str] = SERIES_KEYS) -> Column:
    """Exact linear-interpolation quantile(s) of ``x`` over the row's whole series."""
    return F.percentile(x, q).over(series_scope(keys))


def with_quantiles(rows: DataFrame, wanted: Mapping[str, tuple[str, float | Sequence[float]]], keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """``rows`` with exact quantiles of their series (output name: column and levels), in one window per series.

    :func:`candlewatch.operators.selection.with_selected_quantiles` gives the same columns for series of any length.
    """
    return rows.select("*", *[series_quantile(F.col(column), q, keys).alias(name) for name, (column, q) in wanted.items()])


def _check_columns(df: DataFrame, columns: Sequence[str]) -> None:
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown feature column(s): {', '.join(unknown)}")


def _long(df: DataFrame, keys: Sequence[str], label: str, entries: list[Column], extra=("timestamp", "row_idx")) -> DataFrame:
    return df.select(*keys, *extra, F.inline(F.array(*entries))).withColumnRenamed("_label", label)


# --- statistical outliers ---------------------------------------------------


def mark_zscore_outliers(features: DataFrame, columns=OUTLIER_COLUMNS, z: float = 3.0, keys=SERIES_KEYS) -> DataFrame:
    """Add ``{c}_zscore_outlier``: ``|x - mean| / std > z`` on whole-series mean and sample deviation.

    A column whose mean or deviation is not finite, or whose deviation is zero, flags nothing.
    """
    _check_columns(features, columns)
    scope = series_scope(keys)
    stats = []
    for c in columns:
        stats += [F.avg(c).over(scope).alias(f"_{c}_mean"), F.stddev_samp(c).over(scope).alias(f"_{c}_std")]
    with_stats = features.select("*", *stats)
    flags = []
    for c in columns:
        m, s = F.col(f"_{c}_mean"), F.col(f"_{c}_std")
        usable = is_finite(m) & is_finite(s) & (s > 0)
        score = F.abs(F.try_divide(F.col(c) - m, s))
        flags.append(F.coalesce(usable & (score > F.lit(z)), F.lit(False)).alias(f"{c}_zscore_outlier"))
    return with_stats.select(*features.columns, *flags)


def quartile_levels(columns=OUTLIER_COLUMNS) -> dict[str, tuple[str, list[float]]]:
    """The quantiles that :func:`mark_iqr_outliers` needs."""
    return {f"_{c}_q": (c, [0.25, 0.75]) for c in columns}


def mark_iqr_outliers(features: DataFrame, columns=OUTLIER_COLUMNS, k: float = 1.5, keys=SERIES_KEYS, quantiles=with_quantiles) -> DataFrame:
    """Add ``{c}_iqr_outlier``: below ``p25 - k*IQR`` or above ``p75 + k*IQR`` of the series."""
    _check_columns(features, columns)
    with_q = quantiles(features, quartile_levels(columns), keys)
    flags = []
    for c in columns:
        q1, q3 = F.col(f"_{c}_q")[0], F.col(f"_{c}_q")[1]
        iqr = q3 - q1
        lower, upper = q1 - F.lit(k) * iqr, q3 + F.lit(k) * iqr
        flags.append((strictly_below(F.col(c), lower) | strictly_above(F.col(c), upper)).alias(f"{c}_iqr_outlier"))
    return with_q.select(*features.columns, *flags)


def mark_outliers(features: DataFrame, method: str = "iqr", columns=OUTLIER_COLUMNS, z: float = 3.0, k: float = 1.5, keys=SERIES_KEYS, quantiles=with_quantiles) -> DataFrame:
    """Wide outlier flags ``{c}_{method}_outlier`` for the chosen method."""
    if method == "iqr":
        return mark_iqr_outliers(features, columns, k, keys, quantiles)
    if method == "zscore":
        return mark_zscore_outliers(features, columns, z, keys)
    raise ValueError(f"unknown outlier method {method!r}; expected one of {OUTLIER_METHODS}")


def outliers_long(features: DataFrame, method: str = "iqr", columns=OUTLIER_COLUMNS, z: float = 3.0, k: float = 1.5, keys=SERIES_KEYS, quantiles=with_quantiles) -> DataFrame:
    """One row per feature row and column: ``column, value, is_outlier``."""
    marked = mark_outliers(features, method, columns, z, k, keys, quantiles)
    entries = [
        F.struct(F.lit(c).alias("_label"), F.col(c).alias("value"), F.col(f"{c}_{method}_outlier").alias("is_outlier"))
        for c in columns
    ]
    return _long(marked, keys, "column", entries)


def zscore_outliers(features: DataFrame, columns=OUTLIER_COLUMNS, z: float = 3.0, keys=SERIES_KEYS) -> DataFrame:
    return outliers_long(features, "zscore", columns, z=z, keys=keys)


def iqr_outliers(features: DataFrame, columns=OUTLIER_COLUMNS, k: float = 1.5, keys=SERIES_KEYS, quantiles=with_quantiles) -> DataFrame:
    return outliers_long(features, "iqr", columns, k=k, keys=keys, quantiles=quantiles)


def flagged_rows(features: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Rows flagged by the interquartile detector, with position, time and value."""
    out = iqr_outliers(features, keys=keys).filter(F.col("is_outlier"))
    return out.select(*keys, "column", "row_idx", "timestamp", "value")


# --- rolling-deviation (volatility) anomalies -------------------------------


def mark_volatility_anomalies(features: DataFrame, k: float = 2.5, windows=ROLLING_WINDOWS, keys=SERIES_KEYS) -> DataFrame:
    """Add price/volume thresholds and flags per window.

    For window ``n``: ``price_threshold_{n}`` = mean + k * sample deviation of
    ``price_volatility_{n}m`` over the series, ``price_flag_{n}`` its strict test;
    likewise ``volume_*`` on ``volume_std_{n}m``; ``joint_flag_{n}`` both.
    """
    bad = [n for n in windows if n not in ROLLING_WINDOWS]
    if bad:
        raise ValueError(f"unknown rolling window(s) {bad}; the feature table has {ROLLING_WINDOWS}")
    scope = series_scope(keys)
    mean, deviation = lambda x: F.avg(x).over(scope), lambda x: F.stddev_samp(x).over(scope)
    return volatility_flags(features.select("*", *volatility_thresholds(mean, deviation, k, windows)), windows)


def volatility_thresholds(mean: Callable[[Column], Column], deviation: Callable[[Column], Column], k: float = 2.5, windows=ROLLING_WINDOWS) -> list[Column]:
    """``mean + k * deviation`` of both rolling deviations for each window."""
    sources = (("price", "price_volatility"), ("volume", "volume_std"))
    return [
        (mean(F.col(f"{col}_{n}m")) + F.lit(k) * deviation(F.col(f"{col}_{n}m"))).alias(f"{kind}_threshold_{n}")
        for n in windows for kind, col in sources
    ]


def volatility_flags(with_thr: DataFrame, windows=ROLLING_WINDOWS) -> DataFrame:
    """Add the price, volume and joint flags of each window to rows with their thresholds."""
    flags = []
    for n in windows:
        pf = strictly_above(F.col(f"price_volatility_{n}m"), F.col(f"price_threshold_{n}"))
        vf = strictly_above(F.col(f"volume_std_{n}m"), F.col(f"volume_threshold_{n}"))
        flags += [pf.alias(f"price_flag_{n}"), vf.alias(f"volume_flag_{n}"), (pf & vf).alias(f"joint_flag_{n}")]
    return with_thr.select("*", *flags)


def volatility_long(features: DataFrame, k: float = 2.5, windows=ROLLING_WINDOWS, keys=SERIES_KEYS) -> DataFrame:
    """One row per feature row and window with both thresholds and the three flags."""
    marked = mark_volatility_anomalies(features, k, windows, keys)
    entries = [
        F.struct(
            F.lit(n).cast("int").alias("window_size"),
            F.col(f"price_threshold_{n}").alias("price_threshold"),
            F.col(f"volume_threshold_{n}").alias("volume_threshold"),
            F.col(f"price_flag_{n}").alias("price_flag"),
            F.col(f"volume_flag_{n}").alias("volume_flag"),
            F.col(f"joint_flag_{n}").alias("joint_flag"),
        )
        for n in windows
    ]
    return marked.select(*keys, "timestamp", "row_idx", F.inline(F.array(*entries)))


def price_volatility_anomalies(features: DataFrame, k: float = 2.5, keys=SERIES_KEYS) -> DataFrame:
    v = volatility_long(features, k, keys=keys)
    return v.select(*keys, "timestamp", "row_idx", "window_size", F.col("price_threshold").alias("threshold"), F.col("price_flag").alias("is_anomaly"))


def volume_volatility_anomalies(features: DataFrame, k: float = 2.5, keys=SERIES_KEYS) -> DataFrame:
    v = volatility_long(features, k, keys=keys)
    return v.select(*keys, "timestamp", "row_idx", "window_size", F.col("volume_threshold").alias("threshold"), F.col("volume_flag").alias("is_anomaly"))


def joint_volatility_anomalies(features: DataFrame, k: float = 2.5, keys=SERIES_KEYS) -> DataFrame:
    v = volatility_long(features, k, keys=keys)
    return v.select(*keys, "timestamp", "row_idx", "window_size", "price_flag", "volume_flag", F.col("joint_flag").alias("is_anomaly"))


# --- percentile anomalies ---------------------------------------------------


def percentile_levels(p: float = 95, feature_cols=PERCENTILE_FEATURES) -> dict[str, tuple[str, float]]:
    """The quantiles that :func:`mark_percentile_anomalies` needs."""
    return {f"{f}_pthreshold": (f, p / 100) for f in feature_cols}


def mark_percentile_anomalies(features: DataFrame, p: float = 95, feature_cols=PERCENTILE_FEATURES, keys=SERIES_KEYS, approx_accuracy: int | None = None, quantiles=with_quantiles) -> DataFrame:
    """Add ``{f}_pthreshold`` (the p-th percentile of the series) and ``{f}_panomaly``.

    With ``approx_accuracy`` the threshold is ``percentile_approx`` with that
    accuracy (rank error at most ``n / accuracy``), whose sketch has bounded size
    however long a series is.
    """
    _check_columns(features, feature_cols)
    if approx_accuracy:
        sketched = lambda f: F.percentile_approx(F.col(f), p / 100, approx_accuracy).over(series_scope(keys)).cast("double")
        with_thr = features.select("*", *[sketched(f).alias(f"{f}_pthreshold") for f in feature_cols])
    else:
        with_thr = quantiles(features, percentile_levels(p, feature_cols), keys)
    flags = [strictly_above(F.col(f), F.col(f"{f}_pthreshold")).alias(f"{f}_panomaly") for f in feature_cols]
    return with_thr.select("*", *flags)


def percentile_long(features: DataFrame, p: float = 95, feature_cols=PERCENTILE_FEATURES, keys=SERIES_KEYS, approx_accuracy: int | None = None, quantiles=with_quantiles) -> DataFrame:
    marked = mark_percentile_anomalies(features, p, feature_cols, keys, approx_accuracy, quantiles)
    entries = [
        F.struct(F.lit(f).alias("_label"), F.col(f).alias("value"), F.col(f"{f}_pthreshold").alias("threshold"), F.col(f"{f}_panomaly").alias("is_anomaly"))
        for f in feature_cols
    ]
    return _long(marked, keys, "feature", entries)


def percentile_anomalies(features: DataFrame, p: float = 95, keys=SERIES_KEYS, quantiles=with_quantiles) -> DataFrame:
    return percentile_long(features, p, keys=keys, quantiles=quantiles)


def approx_percentile_anomalies(features: DataFrame, p: float = 95, accuracy: int = 10000, keys=SERIES_KEYS) -> DataFrame:
    """Percentile anomalies against ``percentile_approx`` thresholds (rank error ``<= n / accuracy``)."""
    out = percentile_long(features, p, keys=keys, approx_accuracy=accuracy)
    return out.select(*keys, "timestamp", "feature", "value", "threshold", "is_anomaly")


# --- high-volatility bars ---------------------------------------------------


def mark_high_volatility(features: DataFrame, q: float = 0.9, keys=SERIES_KEYS) -> DataFrame:
    """Add ``high_vol_threshold`` (quantile q of ``price_change_abs``) and ``is_high``."""
    out = features.select("*", series_quantile(F.col("price_change_abs"), q, keys).alias("high_vol_threshold"))
    return out.select("*", strictly_above(F.col("price_change_abs"), F.col("high_vol_threshold")).alias("is_high"))


def high_volatility_bars(features: DataFrame, q: float = 0.9, keys=SERIES_KEYS) -> DataFrame:
    out = mark_high_volatility(features, q, keys)
    return out.select(*keys, "timestamp", "row_idx", F.col("high_vol_threshold").alias("threshold"), "is_high")
