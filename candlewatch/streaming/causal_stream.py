"""Causal anomaly scores over a live candle stream.

Spark rejects row-count windows on streams, so the trailing state of each
series is kept explicitly with ``applyInPandasWithState`` keyed by
``(venue, symbol)``: the last accepted timestamp, the forward-filled close,
volume and turnover, the last 30 price changes and volumes (for the rolling
columns that decide whether a bar is a complete feature row), the number of
feature rows so far and the last ``lookback`` feature rows' absolute price
change and volume (the causal baseline).

Rows of a micro-batch are taken in ``received_at`` order.  A row is accepted
only if its timestamp is later than the series' last accepted bar, so repeats,
revisions and late bars are dropped and every scored bar is emitted exactly
once.  The output therefore equals the batch causal score computed on the
accepted rows, for any split into micro-batches and across restarts from the
checkpoint.

With an allowance (``late_minutes``) a bar waits that long for late and revised
deliveries before it is scored.  Bars then take their place in time order, and
the latest delivery of each counts.  Which deliveries are in time depends on
their own arrival alone, so this output too is the same for any split: the batch
score of the bars as known ``late_minutes`` after each of them.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from candlewatch.operators.scores import (
    CAUSAL_DIVISOR,
    CAUSAL_EPSILON,
    CAUSAL_FLAG_THRESHOLD,
    CAUSAL_LOOKBACK,
    CAUSAL_PRICE_WEIGHT,
    CAUSAL_VOLUME_WEIGHT,
)
from candlewatch.schema import BAR_VALUES, CANDLE_SCHEMA, ROLLING_WINDOWS, SERIES_KEYS

HISTORY = max(ROLLING_WINDOWS)

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("venue", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("realtime_anomaly_score", T.DoubleType()),
        T.StructField("realtime_anomaly_flag", T.BooleanType()),
    ]
)

STATE_SCHEMA = T.StructType(
    [
        T.StructField("last_ts", T.LongType()),
        T.StructField("close_f", T.DoubleType()),
        T.StructField("volume_f", T.DoubleType()),
        T.StructField("turnover_f", T.DoubleType()),
        T.StructField("changes", T.ArrayType(T.DoubleType())),
        T.StructField("volumes", T.ArrayType(T.DoubleType())),
        T.StructField("feature_rows", T.LongType()),
        T.StructField("base_price", T.ArrayType(T.DoubleType())),
        T.StructField("base_volume", T.ArrayType(T.DoubleType())),
    ]
)

#: The state of a series whose bars wait for late deliveries.  The waiting bars are the bytes of an array of doubles: all
#: timestamps, then all arrivals, then each of the five values.
WAITING_STATE_SCHEMA = T.StructType([*STATE_SCHEMA.fields, T.StructField("waiting", T.BinaryType())])

_MINUTE_MS = 60_000

#: Fewest rows of one micro-batch when a stored table is fed as a stream.
SLICE_ROWS = 500_000
#: Fewest rows that a micro-batch should bring to a series on average.
SLICE_ROWS_PER_SERIES = 128


def _ratio(a, b):
    """``a / b`` of two (values, known) pairs; a signed infinity where only ``b`` is zero, unknown where both are."""
    (x, x_known), (y, y_known) = a, b
    zero = y == 0
    return np.where(zero, np.copysign(np.inf, x), x / np.where(zero, 1.0, y)), x_known & y_known & ~(zero & (x == 0))


def _column(values):
    """A (values, known) pair; a NaN counts as missing."""
    return values, ~np.isnan(values)


def _filled(stored, column):
    """``column`` after the value known so far (or None), each gap filled with the last known value."""
    values = np.append(math.nan if stored is None else stored, column[0])
    known = np.append(stored is not None, column[1])
    last = np.maximum.accumulate(np.where(known, np.arange(len(known)), 0))
    return values[last], known[last]


def _change(filled):
    ratio, known = _ratio([x[1:] for x in filled], [x[:-1] for x in filled])
    return ratio - 1.0, known


def _rolling_complete(history, n):
    """For each of the newest ``n`` values: whether every rolling window ending there is full and finite.

    A rolling statistic exists exactly when its window holds only finite values, and the longest window covers the
    shorter ones, so the statistics themselves are not needed to decide whether a bar is a complete feature row.
    """
    finite = np.concatenate([np.zeros(HISTORY, bool), np.isfinite(history)])
    upto = np.append(0, np.cumsum(finite))
    return (upto[HISTORY:] - upto[:-HISTORY] == HISTORY)[-n:]


def neighbours(values, n):
    """Every ``n`` neighbours in each row of ``values``, as a view whose first axis runs through the neighbours.

    Reducing that axis adds up whole rows, which is far quicker than adding up each window for itself.
    """
    return np.moveaxis(sliding_window_view(values, n, axis=1), -1, 0)


def _baselines(values, lookback):
    """Mean and sample deviation of every ``lookback`` neighbours in each row of ``values``, but for the last ones.

    Both are taken from the distances to the first neighbour, so equal values deviate by exactly zero.
    """
    windows = neighbours(values[:, :-1], lookback)
    distances = windows - windows[:1]
    return windows[0] + distances.mean(axis=0), distances.std(axis=0, ddof=1)


class _SeriesState:
    """Mutable copy of one series' state while a micro-batch is processed."""

    def __init__(self, stored, lookback):
        self.lookback = lookback
        stored = stored or (None, None, None, None, [], [], 0, [], [])
        (self.last_ts, self.close_f, self.volume_f, self.turnover_f, self.changes, self.volumes, self.feature_rows, self.base_price, self.base_volume) = stored

    def as_tuple(self):
        return (
            self.last_ts, self.close_f, self.volume_f, self.turnover_f,
            self.changes, self.volumes, self.feature_rows, self.base_price, self.base_volume,
        )

    def accept(self, ts, values):
        """Fold accepted bars into the state, given their times and a row of ``values`` for each of open, high, low, close and volume.

        Returns the times and causal scores of those that have one.
        """
        if not len(ts):
            return ts, np.empty(0)
        with np.errstate(all="ignore"):
            return self._accept(ts, values)

    def _accept(self, ts, values):
        o, h, lo, c, v = [_column(x) for x in values]
        turnover = c[0] * v[0], c[1] & v[1]
        closes, volumes, turnovers = _filled(self.close_f, c), _filled(self.volume_f, v), _filled(self.turnover_f, turnover)
        price_change, volume_change, turnover_change = _change(closes), _change(volumes), _change(turnovers)
        spread = _ratio((h[0] - lo[0], h[1] & lo[1]), c)
        changes = np.append(np.array(self.changes, float), np.where(price_change[1], price_change[0], math.nan))
        recent_volumes = np.append(np.array(self.volumes, float), v[0])
        complete = _rolling_complete(changes, len(ts)) & _rolling_complete(recent_volumes, len(ts))
        for _, known in (o, h, lo, c, v, price_change, spread, volume_change, turnover, turnover_change):
            complete &= known

        features = np.array([np.abs(price_change[0]), v[0]])[:, complete]
        base = np.concatenate([np.array([self.base_price, self.base_volume], float), features], axis=1)
        n = max(0, base.shape[1] - self.lookback)
        times, scores = ts[complete][features.shape[1] - n:], np.empty(0)
        if n:
            mean, deviation = _baselines(base, self.lookback)
            z_price, z_volume = np.abs(base[:, self.lookback:] - mean) / (deviation + CAUSAL_EPSILON)
            combined = (z_price * CAUSAL_PRICE_WEIGHT + z_volume * CAUSAL_VOLUME_WEIGHT) / CAUSAL_DIVISOR
            scores = np.where(combined <= 1.0, combined, 1.0)

        self.last_ts = int(ts[-1])
        self.close_f, self.volume_f, self.turnover_f = [float(x[-1]) if known[-1] else None for x, known in (closes, volumes, turnovers)]
        self.changes, self.volumes = changes[-HISTORY:].tolist(), recent_volumes[-HISTORY:].tolist()
        self.feature_rows += features.shape[1]
        self.base_price, self.base_volume = base[:, -self.lookback:].tolist()
        return times, scores


def _bars(pdfs):
    """The rows of a group as one array: a row each for timestamp, arrival and the five values."""
    columns = ["timestamp", "received_us", *BAR_VALUES]
    return np.concatenate([np.empty((len(columns), 0)), *[np.array([p[c].to_numpy("float64", na_value=math.nan) for c in columns]) for p in pdfs if len(p)]], axis=1)


def _scored(key, times, scores):
    columns = [*key, times.astype("int64"), scores, scores > CAUSAL_FLAG_THRESHOLD]
    return pd.DataFrame(dict(zip(OUTPUT_SCHEMA.names, columns)))


def _score_group(lookback):
    def score(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        bars = _bars(pdfs)
        if not bars.shape[1]:
            return
        bars = bars[:, np.lexsort((bars[0], bars[1]))]
        st = _SeriesState(state.get if state.exists else None, lookback)
        newest = np.maximum.accumulate(np.append(-math.inf if st.last_ts is None else st.last_ts, bars[0]))
        bars = bars[:, bars[0] > newest[:-1]]
        times, scores = st.accept(bars[0], bars[2:])
        state.update(st.as_tuple())
        if len(times):
            yield _scored(key, times, scores)

    return score


def _score_waiting_group(lookback):
    def score(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        *stored, held = state.get if state.exists else (None, b"")
        st = _SeriesState(stored if state.exists else None, lookback)
        rows = _bars(pdfs)
        bars = np.concatenate([np.frombuffer(held).reshape(len(rows), -1), rows], axis=1)
        # The latest delivery of each bar, and of equally late ones the first.
        bars = bars[:, np.lexsort((-np.arange(bars.shape[1]), bars[1], bars[0]))]
        bars = bars[:, np.append(bars[0, 1:] != bars[0, :-1], True)[:bars.shape[1]]]
        # No delivery that is still to come can be in time for a bar that the watermark has passed.
        passed = bars[0] <= state.getCurrentWatermarkMs()
        times, scores = st.accept(bars[0, passed], bars[2:, passed])
        waiting = bars[:, ~passed]
        state.update((*st.as_tuple(), waiting.tobytes()))
        if waiting.size:
            state.setTimeoutTimestamp(int(waiting[0, 0]))
        if len(times):
            yield _scored(key, times, scores)

    return score


def deliveries_in_time(candles: DataFrame, late_minutes: int) -> DataFrame:
    """The rows that arrived at most ``late_minutes`` after the time of their bar."""
    return candles.filter(F.unix_millis("received_at") <= F.col("timestamp") + late_minutes * _MINUTE_MS)


def _scores_after_waiting(candles: DataFrame, lookback: int, late_minutes: int) -> DataFrame:
    # A bar that bears a time after its own arrival must not push the watermark beyond what has arrived.
    event_time = F.least(F.timestamp_millis("timestamp"), "received_at")
    rows = deliveries_in_time(candles, late_minutes).select(
        *SERIES_KEYS, "timestamp", "open", "high", "low", "close", "volume", F.unix_micros("received_at").alias("received_us"), event_time.alias("event_time")
    )
    waiting = rows.withWatermark("event_time", f"{late_minutes * _MINUTE_MS + 1} milliseconds")
    return waiting.groupBy(*SERIES_KEYS).applyInPandasWithState(
        _score_waiting_group(lookback), OUTPUT_SCHEMA, WAITING_STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )


def causal_score_stream(candles: DataFrame, lookback: int = CAUSAL_LOOKBACK, late_minutes: int | None = None) -> DataFrame:
    """Streaming DataFrame of ``venue, symbol, timestamp, realtime_anomaly_score, realtime_anomaly_flag``.

    By default a bar is scored as it arrives.  With ``late_minutes`` it is scored that long after its own time, together
    with all that has arrived by then; files must come roughly in order of arrival.
    """
    if lookback < 2:
        raise ValueError("lookback must be at least 2 so that a sample deviation exists")
    # Ship this module's state machine with the task, so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    if late_minutes is not None:
        return _scores_after_waiting(candles, lookback, late_minutes)
    # Rows without an arrival time come first.
    arrival = F.coalesce(F.unix_micros("received_at"), F.lit(-(2**63))).alias("received_us")
    return candles.select(*SERIES_KEYS, "timestamp", *BAR_VALUES, arrival).groupBy(*SERIES_KEYS).applyInPandasWithState(
        _score_group(lookback), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def rows_worth_a_slice(candles: DataFrame) -> int:
    """Rows of a slice that is large enough for the number of series.

    Each micro-batch loads and stores the state of every series it touches.  With slices of a fixed size, a table of more
    series would have more micro-batches and more states in each of them.
    """
    return max(SLICE_ROWS, SLICE_ROWS_PER_SERIES * candles.select(*SERIES_KEYS).distinct().count())


def arrival_slices(candles: DataFrame, slice_rows: int | None = None, newer_only: bool = True) -> Iterator[DataFrame]:
    """``candles`` in slices of arrival time of about ``slice_rows`` rows, oldest first.

    By default the size follows the number of series (:func:`rows_worth_a_slice`).  Rows received at the same time share a slice.  Rows without an arrival time come first.

    With ``newer_only`` a row that is no newer than an earlier row of its series in the slice is left out, as the scorer
    would drop it unless it waits for late bars.  The cuts are compared with ``received_at`` itself: a table in arrival order is then read about once.
    """
    arrival = F.unix_micros("received_at")
    slices = max(1, -(-candles.count() // (slice_rows or rows_worth_a_slice(candles))))
    cuts = candles.agg(F.percentile_approx(arrival, [i / slices for i in range(1, slices)])).first()[0] if slices > 1 else []
    edges = [None, *sorted(set(cuts or [])), None]
    earlier = Window.partitionBy(*SERIES_KEYS).orderBy("received_at", "timestamp").rowsBetween(Window.unboundedPreceding, -1)
    received = F.col("received_at")
    for low, high in zip(edges, edges[1:]):
        part = candles.select(*CANDLE_SCHEMA.names)
        if low is not None:
            part = part.filter(received > F.timestamp_micros(F.lit(low)))
        if high is not None:
            until = received <= F.timestamp_micros(F.lit(high))
            part = part.filter(received.isNull() | until if low is None else until)
        if not newer_only:
            yield part
            continue
        newest = part.withColumn("_newest", F.max("timestamp").over(earlier))
        yield newest.filter("_newest is null or timestamp > _newest").drop("_newest")


def closing_row(candles: DataFrame, late_minutes: int) -> DataFrame:
    """A row without a series that ends the waiting of every bar in ``candles``.  Bars that arrive after it are too late."""
    last = F.greatest(F.max("timestamp"), F.max(F.unix_millis("received_at"))) + late_minutes * _MINUTE_MS + 2
    row = candles.agg(last.alias("timestamp")).filter("timestamp is not null").withColumn("received_at", F.timestamp_millis("timestamp"))
    others = {f.name: F.lit(None).cast(f.dataType) for f in CANDLE_SCHEMA if f.name not in row.columns}
    return row.withColumns(others).select(*CANDLE_SCHEMA.names)


def replay_candles(
    candles: DataFrame, folder: str, sink_dir: str, checkpoint: str, slice_rows: int | None = None, late_minutes: int | None = None
) -> None:
    """Feed a stored table through the scorer as if it arrived now, slice by slice.

    A slice is written to ``folder`` by as many tasks as its series fill, and scored before the next one is written.  So
    the order of a series' rows depends neither on the number of files nor on their times.  With ``late_minutes`` the
    replay ends with a row that releases the bars still waiting.
    """
    parts = arrival_slices(candles, slice_rows, newer_only=late_minutes is None)
    for part in parts if late_minutes is None else chain(parts, [closing_row(candles, late_minutes)]):
        part.write.mode("append").parquet(folder)
        run_causal_stream(candles.sparkSession, folder, sink_dir, checkpoint, late_minutes=late_minutes)


def read_candle_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Candle parquet files under ``source`` as a stream."""
    reader = spark.readStream.schema(CANDLE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_causal_stream(spark: SparkSession, source: str, sink_dir: str, checkpoint: str, lookback: int = CAUSAL_LOOKBACK, max_files_per_trigger: int | None = None, late_minutes: int | None = None) -> None:
    """Score every candle file available under ``source`` and append the scored rows to ``sink_dir``.

    Runs with ``availableNow``; a later call with the same ``checkpoint`` resumes
    from the stored state and processes only files it has not seen.
    """
    scored = causal_score_stream(read_candle_stream(spark, source, max_files_per_trigger), lookback, late_minutes)
    query = (
        scored.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def read_scored(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The scored rows appended so far."""
    return spark.read.schema(OUTPUT_SCHEMA).parquet(sink_dir).select(*[f.name for f in OUTPUT_SCHEMA.fields])
