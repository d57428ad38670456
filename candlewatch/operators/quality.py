"""Per-series data-quality audit of delivered candles.

Three stacked aggregations, each with a map-side partial step: distinct whole
rows with their multiplicity, then bars (repeats, revisions, lateness and the
current version), then series.  A bar delivered many times is collapsed before
any shuffle, and no step orders a series.  The gap report lists each outage and so
needs the bars of a series in time order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewatch.functions.arith import nan_to_null
from candlewatch.schema import BAR_VALUES, SERIES_KEYS

BAR_MILLIS = 60_000
LATE_ALLOWANCE_MILLIS = 5 * 60_000


def bar_quality_audit(candles: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Counts of repeats, revisions, late rows, null/zero/inverted bars and time gaps per series."""
    row_cols = [*keys, "timestamp", *BAR_VALUES, "received_at"]
    late = F.unix_micros(F.col("received_at")) > (F.col("timestamp") + BAR_MILLIS + LATE_ALLOWANCE_MILLIS) * 1000
    rows = candles.groupBy(*row_cols).agg(F.count(F.lit(1)).alias("_n"), F.count_if(late).alias("_late"))
    order = F.col("received_at")
    per_bar = rows.groupBy(*keys, "timestamp").agg(
        F.sum("_n").alias("_raw"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum("_late").alias("_late"),
        *[F.max_by(F.col(v), order).alias(v) for v in BAR_VALUES],
    )
    values = {v: nan_to_null(F.col(v)) for v in BAR_VALUES}
    any_null = F.lit(False)
    for v in BAR_VALUES:
        any_null = any_null | values[v].isNull()
    per_series = per_bar.groupBy(*keys).agg(
        F.sum("_raw").alias("raw_rows"),
        F.count(F.lit(1)).alias("bars"),
        (F.sum("_raw") - F.sum("_distinct")).alias("repeated_rows"),
        F.count_if(F.col("_distinct") > 1).alias("revised_bars"),
        F.sum("_late").alias("late_rows"),
        F.count_if(any_null).alias("null_bars"),
        F.count_if(values["volume"] == 0).alias("zero_volume_bars"),
        F.count_if(values["close"] == 0).alias("zero_close_bars"),
        F.count_if(values["high"] < values["low"]).alias("inverted_bars"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    gaps = F.floor((F.col("last_ts") - F.col("first_ts")) / F.lit(BAR_MILLIS)).cast("long") - (F.col("bars") - 1)
    return per_series.select(
        *keys,
        *[F.col(c).cast("long").alias(c) for c in ("raw_rows", "bars", "repeated_rows", "revised_bars", "late_rows", "null_bars", "zero_volume_bars", "zero_close_bars", "inverted_bars")],
        gaps.alias("gap_minutes"),
        "first_ts",
        "last_ts",
    )


def gap_report(bars: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """One row per outage of a series: ``gap_start`` and ``gap_end`` (first and last missing minute) and ``missing_minutes``.

    ``bars`` holds one row per ``(keys, timestamp)`` (current bars).  An outage is
    a pair of consecutive bars more than one minute apart; the missing minutes of
    a series sum to its ``gap_minutes`` in :func:`bar_quality_audit`.
    """
    w = Window.partitionBy(*keys).orderBy("timestamp")
    step = F.lit(BAR_MILLIS)
    with_prev = bars.select(*keys, "timestamp", F.lag("timestamp").over(w).alias("_prev"))
    missing = (F.floor((F.col("timestamp") - F.col("_prev")) / step) - 1).cast("long")
    return with_prev.filter(missing > 0).select(
        *keys,
        (F.col("_prev") + step).alias("gap_start"),
        (F.col("timestamp") - step).alias("gap_end"),
        missing.alias("missing_minutes"),
    )
