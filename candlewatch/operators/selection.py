"""Exact quantiles of long series, found without bringing a series together.

A first pass sketches the values of every series (``percentile_approx``, whose state has a fixed size and is merged from
the tasks' parts).  The sketch bounds each wanted quantile from below and above.  A second pass counts the values below
these bounds and the copies of each distinct value between them, again merged from parts; the order statistics are then
picked by their exact rank.  Only the values between the bounds, a few in ``ACCURACY`` of a series, ever meet.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewatch.functions.joins import join_reference
from candlewatch.schema import SERIES_KEYS

#: The sketch's ranks are off by at most one part in this many.
ACCURACY = 10_000
#: Bounds lie this many times the sketch's error beside the wanted rank.
_MARGIN = 4


def _bounds(column: str, q: float) -> Column:
    """Values surely below and above the quantile.

    They are null where the series' end is nearer than the margin, and for a series of no more than ``ACCURACY`` values,
    which are few enough to be ranked as they are.
    """
    low, high = q - _MARGIN / ACCURACY, q + _MARGIN / ACCURACY

    def value(at: float) -> Column:
        return F.when(F.count(column) > ACCURACY, F.percentile_approx(column, at, ACCURACY)) if 0 < at < 1 else F.lit(None).cast("double")

    return F.struct(value(low).alias("low"), value(high).alias("high"), F.count(column).alias("n"))


def _pick(place: Column) -> Column:
    """The value at ``place`` (from 0) from each distinct value and the number of values up to it.

    Between two values it interpolates as ``percentile`` does.
    """
    at = lambda rank: F.min(F.when(F.col("upto") > rank, F.col("value")))
    first, last = F.min(F.floor(place)), F.max(F.ceil(place))
    lower, upper = at(F.floor(place)), at(F.ceil(place))
    missed = (F.coalesce(F.max(F.when(F.col("value").isNull(), F.col("upto"))), F.lit(0)) > first) | (F.max("upto") <= last)
    between = (last - F.min(place)) * lower + (F.min(place) - first) * upper
    return (
        F.when(missed, F.raise_error(F.lit("a quantile lies outside the bounds of its sketch")).cast("double"))
        .when(lower == upper, lower).otherwise(between)
    )


def series_quantiles(rows: DataFrame, wanted: Mapping[str, tuple[str, float | Sequence[float]]], keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """One row for each series with the exact quantiles ``wanted``: output name, and column with one or more levels.

    They equal ``percentile``: nulls are ignored and neighbouring values are interpolated.  ``rows`` is read twice, so it
    should be a stored table.
    """
    levels = {name: [qs] if isinstance(qs, float) else list(qs) for name, (_, qs) in wanted.items()}
    targets = [(column, q) for name, (column, _) in wanted.items() for q in levels[name]]
    bounds = rows.groupBy(*keys).agg(*[_bounds(column, q).alias(f"_b{i}") for i, (column, q) in enumerate(targets)])
    joined = join_reference(rows.select(*keys, *dict.fromkeys(column for column, _ in targets)), bounds, keys)
    entries = []
    for i, (column, _) in enumerate(targets):
        low, high, value = F.col(f"_b{i}.low"), F.col(f"_b{i}.high"), F.col(column)
        is_below = F.coalesce(value < low, F.lit(False))
        counted = value.isNotNull() & (high.isNull() | (value <= high))
        entry = F.struct(F.lit(i).alias("target"), F.when(~is_below, value).alias("value"), F.col(f"_b{i}.n").alias("n"))
        entries.append(F.when(counted, entry))
    group = [*keys, "target", "n"]
    counts = joined.select(*keys, F.inline(F.array_compact(F.array(*entries)))).groupBy(*group, "value").count()
    in_order = Window.partitionBy(*group).orderBy(F.asc_nulls_first("value"))
    place = (F.col("n") - 1) * F.get(F.array(*[F.lit(float(q)) for _, q in targets]), F.col("target"))
    picked = counts.withColumn("upto", F.sum("count").over(in_order)).groupBy(*group).agg(_pick(place).alias("quantile"))
    of_target = iter([F.max(F.when(F.col("target") == i, F.col("quantile"))) for i in range(len(targets))])
    columns = [
        (next(of_target) if isinstance(qs, float) else F.array(*[next(of_target) for _ in levels[name]])).alias(name)
        for name, (_, qs) in wanted.items()
    ]
    return picked.groupBy(*keys).agg(*columns)


def with_selected_quantiles(rows: DataFrame, wanted: Mapping[str, tuple[str, float | Sequence[float]]], keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """``rows`` with the quantiles of their series as further columns."""
    return join_reference(rows, series_quantiles(rows, wanted, keys), keys)
