"""Causal scores after a delivery: only the rows that it can have changed are scored again.

A new or revised bar changes the features of the bars after it as far as the longest rolling frame reaches, and through
the trailing baseline the scores of the next feature rows.  Everything later keeps its score; at most its position moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewatch.functions.joins import join_reference
from candlewatch.operators.features import prepared_features
from candlewatch.operators.scores import CAUSAL_LOOKBACK, with_causal_score
from candlewatch.schema import ROLLING_WINDOWS, SERIES_KEYS
from candlewatch.session import stored

#: Bars after a changed price or volume whose rolling columns still see it.
REACH = max(ROLLING_WINDOWS)
_SCORES = ("realtime_anomaly_score", "realtime_anomaly_flag")


def score_table(features: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The causal score of every feature row, with what the baseline of later rows needs."""
    return with_causal_score(features, keys).select(*keys, "timestamp", "row_idx", "price_change_abs", "volume", *_SCORES)


def _nth(rows: DataFrame, n: int, order: Column, name: str, keys: Sequence[str]) -> DataFrame:
    """The timestamp of each series' ``n``-th row in ``order``; series with fewer rows are missing."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    return rows.select(*keys, "timestamp", place.alias("_place")).filter(F.col("_place") == n).select(*keys, F.col("timestamp").alias(name))


def affected_ranges(earlier: DataFrame, bars: DataFrame, changed: DataFrame, run_dir: str, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """For each series in ``changed``: the rows to score again (``_from`` to ``_to``) and the first bar needed for it (``_read_from``).

    ``_to`` is null if the effect reaches the end of the series, ``_read_from`` if its beginning is needed.  The bars of
    these series are searched several times, so they are stored below ``run_dir``.
    """
    spans = stored(changed.groupBy(*keys).agg(F.min("timestamp").alias("_from"), F.max("timestamp").alias("_last")), f"{run_dir}/spans")
    is_full = (F.col("close").isNotNull() & F.col("volume").isNotNull()).alias("_full")
    bars = stored(join_reference(bars.select(*keys, "timestamp", is_full), spans, keys, how="inner"), f"{run_dir}/searched_bars")
    # Up to the next bar with all values, carried-forward values may stem from the changed one.
    settled = bars.filter("_full and timestamp > _last").groupBy(*keys).agg(F.min("timestamp").alias("_settled"))
    before = _nth(bars.filter("timestamp < _from"), REACH, F.desc("timestamp"), "_frame_from", keys)
    known = join_reference(bars, before, keys, how="inner").filter("_full and timestamp <= _frame_from")
    read_from = known.groupBy(*keys).agg(F.max("timestamp").alias("_read_from"))
    unseen = _nth(join_reference(bars, settled, keys, how="inner").filter("timestamp > _settled"), REACH, F.asc("timestamp"), "_unseen", keys)
    until = _nth(join_reference(earlier, unseen, keys, how="inner").filter("timestamp >= _unseen"), CAUSAL_LOOKBACK, F.asc("timestamp"), "_to", keys)
    return spans.select(*keys, "_from").join(read_from, list(keys), "left").join(until, list(keys), "left")


def rescored(earlier: DataFrame, bars: DataFrame, changed: DataFrame, run_dir: str, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The :func:`score_table` of ``bars``, given that of the bars before some were added or revised.

    Series without a bar in ``changed`` may be missing from ``bars``.
    ``changed`` names these bars (series and ``timestamp``); it may name bars that are as they were.  ``earlier`` should
    be a stored table.  The ranges and the new scores are stored below ``run_dir``.  The column ``rescored`` marks the
    rows that were worked out anew.
    """
    ranges = stored(affected_ranges(earlier, bars, changed, run_dir, keys), f"{run_dir}/ranges")
    in_range = (F.col("timestamp") >= F.col("_from")) & F.coalesce(F.col("timestamp") <= F.col("_to"), F.lit(True))
    needed = F.coalesce(F.col("timestamp") >= F.col("_read_from"), F.lit(True)) & F.coalesce(F.col("timestamp") <= F.col("_to"), F.lit(True))
    features = prepared_features(join_reference(bars, ranges, keys, how="inner").filter(needed).select(bars.columns), keys)
    features = join_reference(features, ranges, keys, how="inner").filter(in_range)

    old = join_reference(earlier, ranges, keys)
    nearest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("timestamp")))
    context = old.filter("timestamp < _from").withColumn("_back", nearest).filter(F.col("_back") <= CAUSAL_LOOKBACK)
    columns = [*keys, "timestamp", "row_idx", "price_change_abs", "volume"]
    both = context.select(*columns, F.lit(False).alias("rescored")).unionByName(features.select(*columns, F.lit(True).alias("rescored")))
    # The rows before the range keep their positions, and the new ones are numbered on from them.
    in_order = Window.partitionBy(*keys).orderBy("timestamp")
    first = F.first(F.when(~F.col("rescored"), F.col("row_idx")).otherwise(0)).over(in_order)
    numbered = both.withColumn("row_idx", (first + F.row_number().over(in_order) - 1).cast("long"))
    new = stored(with_causal_score(numbered, keys).filter("rescored").select(*columns, *_SCORES, "rescored"), f"{run_dir}/new_scores")

    is_old = F.coalesce(~in_range, F.lit(True))
    sizes = new.groupBy(*keys).agg(F.count(F.lit(1)).alias("_new"))
    replaced = old.filter(in_range).groupBy(*keys).agg(F.count(F.lit(1)).alias("_old"))
    shift = ranges.select(*keys).join(sizes, list(keys), "left").join(replaced, list(keys), "left")
    shift = shift.select(*keys, (F.coalesce("_new", F.lit(0)) - F.coalesce("_old", F.lit(0))).alias("_shift"))
    moved = F.when(F.col("timestamp") > F.col("_to"), F.col("_shift")).otherwise(0)
    kept = join_reference(old.filter(is_old), shift, keys).withColumn("row_idx", F.col("row_idx") + moved).withColumn("rescored", F.lit(False))
    return kept.select(new.columns).unionByName(new)
