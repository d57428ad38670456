"""Anomaly counts that follow the deliveries: every delivery renews the series it touches.

A delivery is everything received on one UTC date.  After it, each series with a row in it is scored anew over all that
has been received by then: late and revised bars take their place in time order, and whole-series thresholds move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewatch.functions.joins import join_reference
from candlewatch.operators import series_arrays
from candlewatch.operators.ranking import with_status
from candlewatch.schema import BAR_VALUES, METHODS, SERIES_KEYS
from candlewatch.sources.bars import latest_deliveries

DELIVERY = "delivered_on"


def with_delivery(candles: DataFrame) -> DataFrame:
    """Add the UTC date of each row's arrival (the session's time zone must be UTC)."""
    return candles.withColumn(DELIVERY, F.to_date("received_at"))


def changes_by_delivery(candles: DataFrame, touched: DataFrame) -> DataFrame:
    """What each delivery brought to each touched series: one row per bar, with its delivery.

    ``candles`` have their delivery, and ``touched`` has one row per delivery and series.  Rows of other series are
    dropped first.  All that was received before a series' first delivery in ``touched`` counts as part of that one.
    """
    deliveries = touched.groupBy(*SERIES_KEYS).agg(F.min(DELIVERY).alias("_first"))
    rows = join_reference(candles.filter(F.col(DELIVERY).isNotNull()), deliveries, SERIES_KEYS, how="inner")
    rows = rows.select(*SERIES_KEYS, F.greatest(DELIVERY, "_first").alias(DELIVERY), "timestamp", *BAR_VALUES, "received_at")
    return latest_deliveries(rows, (*SERIES_KEYS, DELIVERY)).drop("received_at")


def totals_after_deliveries(changes: DataFrame) -> DataFrame:
    """The feature rows and five counts of each series after each of its deliveries.

    Features and scores look back only.  So a delivery leaves everything before its first bar as it was, and only the rows
    from there on are worked out again.  The thresholds are taken anew from all rows of the series.
    """
    series_arrays.ship()
    columns = {**dict.fromkeys(SERIES_KEYS, "string"), DELIVERY: "date", **dict.fromkeys(("feature_rows", *METHODS), "long")}
    return changes.groupBy(*SERIES_KEYS).applyInPandas(series_arrays.counting(DELIVERY, list(columns)), ", ".join(map(" ".join, columns.items())))


def counts_after_deliveries(candles: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """One row per delivery and touched series: status, the five counts, their total and the series' preceding total.

    ``earlier`` holds the rows of deliveries that have been applied already; only later ones are worked on.
    """
    keys = (*SERIES_KEYS, DELIVERY)
    candles = with_delivery(candles)
    received = candles
    if earlier is not None and (last := earlier.agg(F.max(DELIVERY)).first()[0]):
        received = candles.filter(F.col("received_at") >= F.date_add(F.lit(last), 1).cast("timestamp"))
    touched = received.select(*keys).distinct()
    totals = totals_after_deliveries(changes_by_delivery(candles, touched))
    rows = with_status(touched, totals, keys)
    previous = F.lag("total").over(Window.partitionBy(*SERIES_KEYS).orderBy(DELIVERY))
    if earlier is not None:
        before = earlier.groupBy(*SERIES_KEYS).agg(F.max_by("total", DELIVERY).alias("_before"))
        rows = join_reference(rows, before, SERIES_KEYS)
        previous = F.coalesce(previous, "_before")
    counts = [c for c in rows.columns if c not in (*keys, "_before")]
    return rows.select(DELIVERY, *SERIES_KEYS, *counts, previous.alias("previous_total"))
