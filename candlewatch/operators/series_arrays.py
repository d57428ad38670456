"""The features and anomaly counts of one series as arrays, kept up to date while bars are added and revised.

The rules are those of :mod:`candlewatch.operators.features`, :mod:`candlewatch.operators.detectors` and
:mod:`candlewatch.operators.scores`.  A missing value is NaN here.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from candlewatch.operators.detectors import percentile_levels, quartile_levels
from candlewatch.operators.features import FILLED
from candlewatch.operators.scores import (
    CAUSAL_DIVISOR,
    CAUSAL_EPSILON,
    CAUSAL_FLAG_THRESHOLD,
    CAUSAL_LOOKBACK,
    CAUSAL_PRICE_WEIGHT,
    CAUSAL_VOLUME_WEIGHT,
    COMPOSITE_PARTS,
    SCALE_EPSILON,
    SCALE_ROWS,
    score_level,
)
from candlewatch.schema import BAR_VALUES, METHODS, ROLLING_WINDOWS
from candlewatch.streaming import causal_stream
from candlewatch.streaming.causal_stream import HISTORY, _baselines, _change, _column, _filled, _ratio, _rolling_complete, neighbours

#: The rows of the array of bars: time, values, and the filled values (whether known, and which) that later bars start from.
_BARS = ("timestamp", *BAR_VALUES, "close_known", "volume_known", "turnover_known", "close_f", "volume_f", "turnover_f", "price_change")
_FILLED = [(_BARS.index(f"{c}_known"), _BARS.index(f"{c}_f")) for c in FILLED]
#: The rows of the array of feature rows.
_ROWS = (
    "timestamp", "volume", "price_change_abs", "volume_change_abs", "hl_spread", "turnover_change",
    *[f"{name}_{n}m" for name in ("price_volatility", "volume_std") for n in ROLLING_WINDOWS], "anomaly_score", "realtime_anomaly_flag",
)
_AT = {name: i for i, name in enumerate(_ROWS)}
_QUARTILES, _HIGHEST, _SCORE = quartile_levels(), percentile_levels(), score_level()


def _deviations(values: np.ndarray, n: int) -> np.ndarray:
    """Sample deviation of every ``n`` neighbours in each row of ``values``; equal values deviate by exactly zero."""
    windows = neighbours(values, n)
    return (windows - windows[:1]).std(axis=0, ddof=1)


def _with_bars(bars: np.ndarray, rows: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``bars`` and their feature ``rows`` after ``new`` bars (times and values), all of them later."""
    times, values = new[0], [_column(x) for x in new[1:]]
    o, h, lo, c, v = values
    stored = [bars[value, -1] if bars.shape[1] and bars[known, -1] else None for known, value in _FILLED]
    filled = [_filled(x, column) for x, column in zip(stored, (c, v, (c[0] * v[0], c[1] & v[1])))]
    changes = [_change(x) for x in filled]
    spread = _ratio((h[0] - lo[0], h[1] & lo[1]), c)
    complete = np.logical_and.reduce([known for _, known in (*values, *changes, spread)])

    price_change = np.where(changes[0][1], changes[0][0], math.nan)
    earlier = bars[[-1, _BARS.index("volume")], -HISTORY:]
    history = np.concatenate([np.full((2, HISTORY - earlier.shape[1]), math.nan), earlier, [price_change, v[0]]], axis=1)
    for values in history:
        complete &= _rolling_complete(values, len(times))
    deviations = np.stack([_deviations(history[:, HISTORY + 1 - n:], n) for n in ROLLING_WINDOWS], axis=1).reshape(-1, len(times))
    grown = np.concatenate([bars, [times, *new[1:], *[known[1:] for _, known in filled], *[x[1:] for x, _ in filled], price_change]], axis=1)
    complete &= np.isfinite(times)
    features = np.array([times, v[0], np.abs(changes[0][0]), np.abs(changes[1][0]), spread[0], changes[2][0], *deviations])[:, complete]
    return grown, np.concatenate([rows, np.concatenate([features, [_composite_scores(rows, features), _causal_flags(rows, features)]])], axis=1)


def _composite_scores(rows: np.ndarray, features: np.ndarray) -> np.ndarray:
    columns = [_AT[column] for column, _, _ in COMPOSITE_PARTS]
    x, earlier = features[columns], rows[columns, -(SCALE_ROWS - 1):]
    known = np.concatenate([np.full((len(x), SCALE_ROWS - earlier.shape[1]), math.nan), earlier, x], axis=1)
    finite = np.isfinite(known)
    low = neighbours(np.where(finite, known, math.inf), SCALE_ROWS)[..., 1:].min(axis=0)
    high = neighbours(np.where(finite, known, -math.inf), SCALE_ROWS)[..., 1:].max(axis=0)
    scaled = np.where(low <= high, (x - low) / (high - low + SCALE_EPSILON), 0.0)
    score = np.zeros(features.shape[1])
    for part, (_, _, weight) in zip(np.where(np.isnan(scaled), 0.0, scaled), COMPOSITE_PARTS):
        score = score + part * weight
    return score


def _causal_flags(rows: np.ndarray, features: np.ndarray) -> np.ndarray:
    columns = [_AT["price_change_abs"], _AT["volume"]]
    base = np.concatenate([rows[columns, -CAUSAL_LOOKBACK:], features[columns]], axis=1)
    flags = np.zeros(features.shape[1])
    if (n := base.shape[1] - CAUSAL_LOOKBACK) > 0:
        mean, deviation = _baselines(base, CAUSAL_LOOKBACK)
        z_price, z_volume = np.abs(base[:, CAUSAL_LOOKBACK:] - mean) / (deviation + CAUSAL_EPSILON)
        combined = (z_price * CAUSAL_PRICE_WEIGHT + z_volume * CAUSAL_VOLUME_WEIGHT) / CAUSAL_DIVISOR
        flags[-n:] = ~(combined <= CAUSAL_FLAG_THRESHOLD)
    return flags


def quantiles(values: np.ndarray, levels: Sequence[float]) -> list[float]:
    """Exact quantiles, interpolated between neighbours as Spark's ``percentile`` does."""
    places = [(len(values) - 1) * q for q in levels]
    ends = [(math.floor(place), math.ceil(place)) for place in places]
    ordered = np.partition(values, sorted({i for pair in ends for i in pair}))
    found = []
    for place, (first, last) in zip(places, ends):
        lower, upper = ordered[first], ordered[last]
        found.append(lower if lower == upper or first == last else (last - place) * lower + (place - first) * upper)
    return found


def method_flags(rows: np.ndarray) -> list[list[np.ndarray]]:
    """The flags of each of the five methods for every row (one array per column, window or feature), under thresholds of all ``rows``."""
    column = lambda name: rows[_AT[name]]
    wanted: dict[str, list[float]] = {}
    for name, q in (*_QUARTILES.values(), *_HIGHEST.values(), *_SCORE.values()):
        wanted.setdefault(name, []).extend(q if isinstance(q, list) else [q])
    found = {(name, q): value for name, levels in wanted.items() for q, value in zip(levels, quantiles(column(name), levels))}
    above = lambda levels: [column(name) > found[name, q] for name, q in levels.values()]

    iqr = []
    for name, (low, high) in _QUARTILES.values():
        q1, q3 = found[name, low], found[name, high]
        iqr.append((column(name) < q1 - 1.5 * (q3 - q1)) | (column(name) > q3 + 1.5 * (q3 - q1)))
    is_high = lambda x: x > x.mean() + 2.5 * x.std(ddof=1) if len(x) > 1 else np.zeros(len(x), bool)
    volatility = [is_high(column(f"price_volatility_{n}m")) & is_high(column(f"volume_std_{n}m")) for n in ROLLING_WINDOWS]
    return [iqr, volatility, above(_HIGHEST), above(_SCORE), [column("realtime_anomaly_flag") != 0]]


def method_counts(rows: np.ndarray) -> tuple[int, ...]:
    """The number of flags of each of the five methods, under thresholds of all ``rows``."""
    if not rows.shape[1]:
        return 0, 0, 0, 0, 0
    return tuple(sum(map(np.count_nonzero, flags)) for flags in method_flags(rows))


def _feature_rows(bars: pa.Table) -> np.ndarray:
    """The feature rows of a whole series in time order."""
    new = np.array([bars[c].to_numpy().astype("float64") for c in ("timestamp", *BAR_VALUES)])
    with np.errstate(all="ignore"):
        return _with_bars(np.empty((len(_BARS), 0)), np.empty((len(_ROWS), 0)), new[:, np.argsort(new[0], kind="stable")])[1]


def count_flags(bars: pa.Table) -> list[tuple]:
    """The number of feature rows of a series and its five counts; nothing without feature rows."""
    rows = _feature_rows(bars)
    with np.errstate(all="ignore"):
        return [(rows.shape[1], *method_counts(rows))] if rows.shape[1] else []


def count_flags_of_lines(lines: pa.Table) -> list[tuple]:
    """:func:`count_flags` for the lines of a file, of which the first with each timestamp counts."""
    lines = lines.select(["line_no", "timestamp", *BAR_VALUES]).sort_by("line_no")
    places = pa.table({"timestamp": lines["timestamp"], "place": np.arange(len(lines))})
    first = places.group_by("timestamp", use_threads=False).aggregate([("place", "min")])
    return count_flags(lines.take(first["place_min"]))


def count_shocks(bars: pa.Table) -> list[tuple]:
    """For each method: its name, the shocks among the feature rows, those of them that it flags, and other flagged rows."""
    rows = _feature_rows(bars)
    if rows.shape[1] <= CAUSAL_LOOKBACK:
        return []
    shock = np.isin(rows[0], bars.filter(bars["is_shock"])["timestamp"].to_numpy())
    with np.errstate(all="ignore"):
        flagged = [np.logical_or.reduce(flags) for flags in method_flags(rows)]
    return [(m, *map(np.count_nonzero, (shock, shock & f, ~shock & f))) for m, f in zip(METHODS, flagged)]


def ship() -> None:
    """Ship these functions with the tasks that call them, so executors need not have the package installed."""
    for module in (sys.modules[__name__], causal_stream):
        cloudpickle.register_pickle_by_value(module)


def per_series(bars: DataFrame, keys: Sequence[str], count: Callable[[pa.Table], list[tuple]], columns: Mapping[str, pa.DataType]) -> DataFrame:
    """The rows that ``count`` makes of each series of ``bars``: the keys and ``columns``."""
    ship()

    def of_series(key: tuple[pa.Scalar, ...], series: pa.Table) -> pa.Table:
        rows = count(series)
        found = {name: pa.array([row[i] for row in rows], type_) for i, (name, type_) in enumerate(columns.items())}
        return pa.table({name: pa.array([value.as_py()] * len(rows), value.type) for name, value in zip(keys, key)} | found)

    schema = T.StructType([bars.schema[k] for k in keys] + [T.StructField(name, from_arrow_type(type_)) for name, type_ in columns.items()])
    return bars.groupBy(*keys).applyInArrow(of_series, schema)


def counting(delivery: str, columns: Sequence[str]) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """A function of one series' changes that returns its number of feature rows and its counts after each ``delivery``."""

    def count(key: tuple, changes: pd.DataFrame) -> pd.DataFrame:
        bars, rows, counts = np.empty((len(_BARS), 0)), np.empty((len(_ROWS), 0)), []
        for day, delivered in changes.groupby(delivery):
            new = delivered[["timestamp", *BAR_VALUES]].to_numpy("float64", na_value=math.nan).T
            # A bar without a time comes before all others.
            new[0] = np.where(np.isnan(new[0]), -math.inf, new[0])
            at = np.searchsorted(bars[0], new[0].min())
            later = np.concatenate([bars[:len(new), at:], new], axis=1)
            later = later[:, np.argsort(later[0], kind="stable")]
            # Of equal times the delivered bar comes last, and it counts.
            later = later[:, np.append(later[0, 1:] != later[0, :-1], True)]
            with np.errstate(all="ignore"):
                bars, rows = _with_bars(bars[:, :at], rows[:, :np.searchsorted(rows[0], later[0, 0])], later)
                counts.append((*key, day, rows.shape[1], *method_counts(rows)))
        return pd.DataFrame(counts, columns=columns)

    return count
