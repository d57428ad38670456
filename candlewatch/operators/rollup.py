"""Longer bars from one-minute bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewatch.operators.quality import BAR_MILLIS
from candlewatch.schema import SERIES_KEYS

INTERVAL_MINUTES = (5, 15, 30)


def bar_rollup(bars: DataFrame, minutes: Sequence[int] = INTERVAL_MINUTES, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Bars of each length in ``minutes``, aligned to the epoch; missing values are skipped one by one.

    The aggregate needs no order, so each task reduces its own rows before the shuffle, however long a series is.
    """
    time = F.col("timestamp")
    intervals = F.array(*[
        F.struct(F.lit(n).cast("int").alias("interval_minutes"), (time - F.pmod(time, F.lit(n * BAR_MILLIS))).alias("start"))
        for n in minutes
    ])
    return bars.select("*", F.inline(intervals)).groupBy(*keys, "interval_minutes", "start").agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), time)).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), time)).alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("n_bars"),
    )
