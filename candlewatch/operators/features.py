"""Per-bar features and the prepared feature table.

All windows here share one specification, ``partitionBy(keys).orderBy(timestamp)``,
so Spark plans one hash exchange on the series key and one sort, then chains the
window operators inside the same stage.  Frames count rows, not minutes: a
"5-bar" window is the current bar and the four before it, whatever the time gaps.

Rules kept from the analysis this library re-implements:

* Changes use forward-filled values: ``x_filled`` is the last non-null ``x`` up to
  the bar, and the change is ``x_filled / previous x_filled - 1`` under the
  ``ratio`` rule (``±inf`` after a zero, null for 0/0).  A null close thus costs
  only its own bar.
* Rolling statistics read the unfilled column and are null unless all ``n``
  values in the frame are finite.
* The feature table keeps only complete rows (no null in any column; infinities
  stay) and numbers them from 0 per series as ``row_idx``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewatch.functions.arith import is_finite, ratio, relative_change
from candlewatch.functions.timefmt import hour_of_day, utc_datetime
from candlewatch.schema import BAR_VALUES, FEATURE_VALUE_COLUMNS, ROLLING_WINDOWS, SERIES_KEYS


def series_window(keys: Sequence[str] = SERIES_KEYS) -> Window:
    """Bars of one series in time order."""
    return Window.partitionBy(*keys).orderBy("timestamp")


def series_scope(keys: Sequence[str] = SERIES_KEYS) -> Window:
    """All rows of one series, unordered (for whole-series statistics)."""
    return Window.partitionBy(*keys)


def trailing(keys: Sequence[str], n: int) -> Window:
    """The current row and the ``n - 1`` rows before it."""
    return series_window(keys).rowsBetween(-(n - 1), 0)


def preceding(keys: Sequence[str], n: int) -> Window:
    """The ``n`` rows before the current one, excluding it."""
    return series_window(keys).rowsBetween(-n, -1)


def full_window_stat(agg, x: Column, keys: Sequence[str], n: int) -> Column:
    """``agg(x)`` over the last ``n`` bars, null unless all ``n`` values are finite."""
    frame = trailing(keys, n)
    n_finite = F.sum(is_finite(x).cast("int")).over(frame)
    return F.when(n_finite == n, agg(x).over(frame))


def hl_spread(high: Column, low: Column, close: Column) -> Column:
    """Bar range relative to the close."""
    return ratio(high - low, close)


def turnover(close: Column, volume: Column) -> Column:
    """Traded value of the bar."""
    return close * volume


FILLED = ("close", "volume", "turnover")


def with_filled_values(bars: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Bars plus ``turnover`` and, for each column of ``FILLED``, its last non-null value up to the bar."""
    upto = series_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    with_turnover = bars.select("*", turnover(F.col("close"), F.col("volume")).alias("turnover"))
    return with_turnover.select("*", *[F.last(c, ignorenulls=True).over(upto).alias(f"_{c}_f") for c in FILLED])


def changes_of_filled(filled: DataFrame, columns: Sequence[str], keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """``columns`` of the bars, the spread and the relative changes of the filled values."""
    w = series_window(keys)
    changes = filled.select(
        *columns,
        "turnover",
        *[relative_change(F.col(f"_{c}_f"), F.lag(f"_{c}_f").over(w)).alias(name) for c, name in zip(FILLED, ("price_change", "volume_change", "turnover_change"))],
    )
    return changes.select(
        *columns,
        "price_change",
        F.abs("price_change").alias("price_change_abs"),
        hl_spread(F.col("high"), F.col("low"), F.col("close")).alias("hl_spread"),
        "volume_change",
        F.abs("volume_change").alias("volume_change_abs"),
        "turnover",
        "turnover_change",
    )


def bar_changes(bars: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Bars plus spread, turnover and the three relative changes (before any row filter)."""
    return changes_of_filled(with_filled_values(bars, keys), bars.columns, keys)


def rolling_columns(keys: Sequence[str], windows: Sequence[int] = ROLLING_WINDOWS) -> list[Column]:
    """The nine rolling columns: price volatility, volume mean and volume deviation per window."""
    pc, vol = F.col("price_change"), F.col("volume")
    cols = [full_window_stat(F.stddev_samp, pc, keys, n).alias(f"price_volatility_{n}m") for n in windows]
    cols += [full_window_stat(F.avg, vol, keys, n).alias(f"volume_ma_{n}m") for n in windows]
    cols += [full_window_stat(F.stddev_samp, vol, keys, n).alias(f"volume_std_{n}m") for n in windows]
    return cols


def bar_features(bars: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """All derived columns for every bar, before incomplete rows are dropped."""
    return features_of_changes(bar_changes(bars, keys), keys)


def features_of_changes(changes: DataFrame, keys: Sequence[str] = SERIES_KEYS, carried: Sequence[str] = ()) -> DataFrame:
    """The columns of the feature table, and those of ``carried``, for bars with their changes."""
    return changes.select(
        *keys,
        *carried,
        "timestamp",
        *BAR_VALUES,
        utc_datetime(F.col("timestamp")).alias("datetime"),
        "price_change",
        "price_change_abs",
        "hl_spread",
        "volume_change",
        "volume_change_abs",
        "turnover",
        "turnover_change",
        *rolling_columns(keys),
    )


def is_complete() -> Column:
    """Whether a row of the feature columns has no null."""
    return reduce(and_, [F.col(c).isNotNull() for c in FEATURE_VALUE_COLUMNS])


def prepared_features(bars: DataFrame, keys: Sequence[str] = SERIES_KEYS, carried: Sequence[str] = ()) -> DataFrame:
    """The feature table every detector reads: complete rows only, numbered by ``row_idx``.

    ``bars`` must hold one row per ``(keys, timestamp)`` (see ``current_bars``).  Further columns of theirs stay if
    ``carried`` names them.
    """
    kept = features_of_changes(bar_changes(bars, keys), keys, carried).filter(is_complete())
    return kept.select("*", (F.row_number().over(series_window(keys)) - 1).cast("long").alias("row_idx"))


def with_hour(df: DataFrame) -> DataFrame:
    """Add the UTC ``hour`` (0-23) of each row's ``timestamp``."""
    return df.withColumn("hour", hour_of_day(F.col("timestamp")))


def feature_row_count(keys: Sequence[str] = SERIES_KEYS) -> Column:
    """Number of feature rows of the row's series (a whole-series window count)."""
    return F.count(F.lit(1)).over(series_scope(keys))


def rolling_long(bars: DataFrame, stat: str, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """One row per bar and window with the rolling column ``stat`` (price_volatility, volume_ma, volume_std)."""
    feats = bar_features(bars, keys)
    entries = F.array(
        *[F.struct(F.lit(n).cast("int").alias("window_size"), F.col(f"{stat}_{n}m").alias(stat)) for n in ROLLING_WINDOWS]
    )
    return feats.select(*keys, "timestamp", F.inline(entries))
