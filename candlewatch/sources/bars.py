"""From delivered candle rows to current bars.

A collector delivers bars late, repeats them and revises them.  The current
version of a bar is the delivery with the latest ``received_at``.  The reduction
is a hash aggregate keyed by ``(venue, symbol, timestamp)`` with a map-side
partial step, so a bar delivered millions of times is collapsed inside each scan
task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewatch.functions.arith import nan_to_null
from candlewatch.schema import BAR_VALUES, SERIES_KEYS, require_columns


def ohlcv_projection(candles: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Series key, ``timestamp`` and the five bar values of every row; a missing column raises."""
    cols = [*keys, "timestamp", *BAR_VALUES]
    require_columns(candles, cols, "candle table")
    return candles.select(*cols)


def complete_rows(candles: DataFrame) -> DataFrame:
    """Rows with no null and no NaN in any column; infinities are kept."""
    cond = F.lit(True)
    for name, dtype in candles.dtypes:
        c = F.col(name)
        ok = c.isNotNull()
        if dtype in ("double", "float"):
            ok = ok & ~F.isnan(c)
        cond = cond & ok
    return candles.filter(cond)


def latest_deliveries(candles: DataFrame, keys: Sequence[str] = SERIES_KEYS, keep_nan: bool = False, carried: Sequence[str] = (), also: Sequence[Column] = ()) -> DataFrame:
    """One row per ``(keys, timestamp)``: the delivery with the greatest ``received_at``.

    Each value is taken with ``max_by(value, received_at)``.  Every column makes the
    same choice because the choice depends on ``received_at`` alone, so the values
    of one row are never mixed with another's, and the aggregate stays a
    partial/final hash aggregate with fixed-width buffers.  Further columns named in
    ``carried`` come from the same delivery, and ``also`` holds further aggregates over all deliveries of the bar.
    """
    require_columns(candles, [*keys, "timestamp", *BAR_VALUES, "received_at"], "candle table")
    order = F.col("received_at")
    aggs = [F.max_by(F.col(v), order).alias(v) for v in (*BAR_VALUES, *carried)]
    merged = candles.groupBy(*keys, "timestamp").agg(*aggs, F.max(order).alias("received_at"), *also)
    values = [F.col(v) if keep_nan else nan_to_null(F.col(v)).alias(v) for v in BAR_VALUES]
    others = [c for c in merged.columns if c not in (*keys, "timestamp", *BAR_VALUES, *carried, "received_at")]
    return merged.select(*keys, "timestamp", *values, *carried, "received_at", *others)


def current_bars(candles: DataFrame, keys: Sequence[str] = SERIES_KEYS, carried: Sequence[str] = ()) -> DataFrame:
    """Current bars: latest delivery per ``(keys, timestamp)``, NaN as null, without ``received_at``."""
    return latest_deliveries(candles, keys, carried=carried).drop("received_at")


def first_line_bars(rows: DataFrame, keys: Sequence[str], order_col: str = "line_no") -> DataFrame:
    """One row per ``(keys, timestamp)`` keeping the row with the smallest ``order_col``."""
    order = F.col(order_col)
    aggs = [F.min_by(F.col(v), order).alias(v) for v in BAR_VALUES]
    return rows.groupBy(*keys, "timestamp").agg(*aggs).select(*keys, "timestamp", *BAR_VALUES)
