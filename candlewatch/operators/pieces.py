"""Long series worked on in pieces of time, by several tasks at once.

A window over a whole series runs in one task, however long the series is.  Here a series is cut into pieces, and each
piece gets from the earlier ones what its rows look back at:

* the rows before it, as many as the longest frame reaches (:func:`with_context`),
* the last known values that are carried forward (:func:`_carried_forward`),
* the number of feature rows so far (:func:`_numbered`),
* runs that reach the edge of a piece and may go on in the next one (:func:`volatility_clusters`).

What passes between pieces is a few rows for each piece, so the tables that hold it stay small.  Results equal those of
windows over whole series.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewatch.functions.arith import strictly_above
from candlewatch.functions.joins import join_reference
from candlewatch.operators.detectors import (
    mark_iqr_outliers,
    mark_percentile_anomalies,
    percentile_levels,
    quartile_levels,
    volatility_flags,
    volatility_thresholds,
)
from candlewatch.operators.features import (
    FILLED,
    changes_of_filled,
    features_of_changes,
    is_complete,
    series_window,
    with_filled_values,
)
from candlewatch.operators.scores import CAUSAL_LOOKBACK, mark_high_scores, score_level, with_causal_score, with_composite_score
from candlewatch.operators.patterns import CLUSTER_MIN_LENGTH, HIGH_VOL_QUANTILE
from candlewatch.operators.selection import series_quantiles, with_selected_quantiles
from candlewatch.schema import ROLLING_WINDOWS, SERIES_KEYS
from candlewatch.session import stored

BARS_A_DAY = 1_440
#: Days of one piece: at most 43,200 bars.
PIECE_DAYS = 30
PIECE = "_piece"
_CONTEXT = "_is_context"
_DAY_MS = 86_400_000


def with_piece(rows: DataFrame, days: int = PIECE_DAYS) -> DataFrame:
    """Add the number of the piece of time that each row's ``timestamp`` lies in."""
    return rows.withColumn(PIECE, F.floor(F.col("timestamp") / F.lit(days * _DAY_MS)))


def with_context(rows: DataFrame, reach: int, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """``rows`` (with their piece), and before each piece copies of the ``reach`` rows that precede it in its series.

    The copies have ``_is_context`` set.  Every piece holds at least one row, so the rows that precede a piece lie in
    the last ``reach`` pieces before it, and of each of these only the last ``reach`` rows matter.
    """
    columns = ["timestamp", *[c for c in rows.columns if c not in (*keys, PIECE, "timestamp")]]
    from_end = Window.partitionBy(*keys, PIECE).orderBy(F.desc("timestamp"))
    last_rows = rows.withColumn("_from_end", F.row_number().over(from_end)).filter(F.col("_from_end") <= reach)
    ends = last_rows.groupBy(*keys, PIECE).agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("_rows"))
    earlier = Window.partitionBy(*keys).orderBy(PIECE).rowsBetween(-reach, -1)
    before = ends.select(*keys, PIECE, F.flatten(F.collect_list("_rows").over(earlier)).alias("_rows"))
    nearest = F.slice("_rows", F.greatest(F.size("_rows") - reach, F.lit(0)) + 1, F.lit(reach))
    context = before.select(*keys, PIECE, F.inline(nearest))
    return rows.withColumn(_CONTEXT, F.lit(False)).unionByName(context.withColumn(_CONTEXT, F.lit(True)))


def in_pieces(rows: DataFrame, reach: int, operator: Callable[[DataFrame, tuple[str, ...]], DataFrame], keys: Sequence[str] = SERIES_KEYS, days: int = PIECE_DAYS) -> DataFrame:
    """``operator(rows, keys)`` for an operator whose window frames reach back over at most ``reach`` rows.

    ``rows`` is read twice, so it should be a stored table.  The operator must keep its input columns.
    """
    done = operator(with_context(with_piece(rows, days), reach, keys), (*keys, PIECE))
    return done.filter(~F.col(_CONTEXT)).drop(PIECE, _CONTEXT)


def _carried_forward(filled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fill what is still missing in a piece with the last known value of the pieces before it."""
    names = [f"_{c}_f" for c in FILLED]
    ends = filled.groupBy(*keys, PIECE).agg(*[F.max_by(c, "timestamp").alias(c) for c in names])
    earlier = Window.partitionBy(*keys).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
    known = ends.select(*keys, PIECE, *[F.last(c, ignorenulls=True).over(earlier).alias(f"{c}_before") for c in names])
    joined = join_reference(filled, known, [*keys, PIECE])
    return joined.select(*[F.coalesce(c, f"{c}_before").alias(c) if c in names else F.col(c) for c in filled.columns])


def _numbered(kept: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Turn ``row_idx`` within each piece into the position within the series."""
    sizes = kept.groupBy(*keys, PIECE).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, PIECE, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    joined = join_reference(kept, offsets, [*keys, PIECE])
    return joined.withColumn("row_idx", F.col("row_idx") + F.col("_before")).select(*[c for c in kept.columns if c != PIECE])


def prepared_features(bars: DataFrame, run_dir: str, keys: Sequence[str] = SERIES_KEYS, days: int = PIECE_DAYS, columns: Sequence[str] | None = None) -> DataFrame:
    """The feature table of :func:`candlewatch.operators.features.prepared_features`, worked out in pieces.

    Two intermediate tables go below ``run_dir``: the bars with their filled values, and the features numbered within
    their pieces.  With ``columns`` only these features are stored and returned, after the keys and ``timestamp``.
    """
    by_piece = (*keys, PIECE)
    filled = stored(with_filled_values(with_piece(bars, days), by_piece), f"{run_dir}/filled")
    # The oldest change in the longest frame looks back one bar further.
    rows = with_context(_carried_forward(filled, keys), max(ROLLING_WINDOWS), keys)
    features = features_of_changes(changes_of_filled(rows, [*bars.columns, PIECE, _CONTEXT], by_piece), by_piece, [_CONTEXT])
    kept = features.filter(is_complete() & ~F.col(_CONTEXT)).drop(_CONTEXT)
    position = (F.row_number().over(series_window(by_piece)) - 1).cast("long")
    numbered = kept.withColumn("row_idx", position)
    if columns is not None:
        numbered = numbered.select(*by_piece, "timestamp", *columns, "row_idx")
    return _numbered(stored(numbered, f"{run_dir}/pieces"), keys)


def mark_all_methods(features: DataFrame, run_dir: str, keys: Sequence[str] = SERIES_KEYS, days: int = PIECE_DAYS) -> DataFrame:
    """Feature rows with the flags of all five methods, without a window over a whole series.

    Scores are worked out in pieces and stored below ``run_dir``; thresholds are exact quantiles, and means and
    deviations merged from the tasks' parts.  ``features`` should be a stored table.
    """
    scored = in_pieces(features, CAUSAL_LOOKBACK, lambda rows, by: with_causal_score(with_composite_score(rows, by), by), keys, days)
    scored = stored(scored, f"{run_dir}/scored")
    statistics = scored.groupBy(*keys).agg(*volatility_thresholds(F.avg, F.stddev_samp))
    quantiles = series_quantiles(scored, quartile_levels() | percentile_levels() | score_level(), keys)
    marked = volatility_flags(join_reference(scored, stored(statistics.join(quantiles, [*keys], "left"), f"{run_dir}/thresholds"), keys))
    for mark in (mark_iqr_outliers, mark_percentile_anomalies, mark_high_scores):
        marked = mark(marked, keys=keys, quantiles=lambda rows, wanted, of: rows)
    return marked


def _runs(rows: DataFrame, flag: str, keys: Sequence[str]) -> DataFrame:
    """The unbroken runs of flagged rows in each piece, by ``row_idx``."""
    flagged = rows.filter(flag).select(*keys, PIECE, "row_idx", "timestamp")
    place = F.row_number().over(Window.partitionBy(*keys, PIECE).orderBy("row_idx"))
    ends = [f(c).alias(name) for f, c, name in (
        (F.min, "row_idx", "start_idx"), (F.max, "row_idx", "end_idx"), (F.min, "timestamp", "start_time"), (F.max, "timestamp", "end_time"),
    )]
    return flagged.withColumn("_run", F.col("row_idx") - place).groupBy(*keys, PIECE, "_run").agg(*ends).drop("_run")


def volatility_clusters(
    features: DataFrame,
    run_dir: str,
    q: float = HIGH_VOL_QUANTILE,
    min_length: int = CLUSTER_MIN_LENGTH,
    include_open: bool = False,
    keys: Sequence[str] = SERIES_KEYS,
    days: int = PIECE_DAYS,
) -> DataFrame:
    """The clusters of :func:`candlewatch.operators.patterns.volatility_clusters`, found piece by piece.

    A run inside a piece is complete.  Of each piece only the runs at its two edges meet those of its neighbours, and
    runs that follow each other without a gap become one, over any number of pieces.  ``features`` is read twice, so it
    should be a stored table; the marked rows are stored below ``run_dir``.
    """
    marked = with_selected_quantiles(features, {"_threshold": ("price_change_abs", q)}, keys)
    is_high = strictly_above(F.col("price_change_abs"), F.col("_threshold")).alias("is_high")
    rows = stored(with_piece(marked, days).select(*keys, PIECE, "timestamp", "row_idx", is_high), f"{run_dir}/high_rows")
    extents = rows.groupBy(*keys, PIECE).agg(F.min("row_idx").alias("_first"), F.max("row_idx").alias("_last"))
    extents = extents.withColumn("_series_last", F.max("_last").over(Window.partitionBy(*keys)))
    runs = join_reference(_runs(rows, "is_high", keys), extents, [*keys, PIECE])
    at_edge = (F.col("start_idx") == F.col("_first")) | (F.col("end_idx") == F.col("_last"))
    columns = [*keys, "start_idx", "end_idx", "start_time", "end_time", "_series_last"]

    in_order = Window.partitionBy(*keys).orderBy("start_idx")
    opens = F.coalesce(F.col("start_idx") != F.lag("end_idx").over(in_order) + 1, F.lit(True)).cast("long")
    numbered = runs.filter(at_edge).withColumn("_opens", opens).withColumn("_run", F.sum("_opens").over(in_order))
    joined = numbered.groupBy(*keys, "_run", "_series_last").agg(
        *[F.min(c).alias(c) for c in ("start_idx", "start_time")], *[F.max(c).alias(c) for c in ("end_idx", "end_time")]
    )
    clusters = runs.filter(~at_edge).select(columns).unionByName(joined.select(columns))
    n_bars = F.col("end_idx") - F.col("start_idx") + 1
    closed = F.lit(include_open) | (F.col("end_idx") < F.col("_series_last"))
    return clusters.filter(closed & (n_bars >= min_length)).select(*columns[:-1], n_bars.alias("n_bars"))
