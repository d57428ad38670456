"""One function per query, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the parquet tables (``candles.parquet``,
``candle_files.parquet``, ``csv_lines.parquet`` ...).  Every job pins the
session to UTC, builds its plan from the library operators and returns the
result without collecting it.  Jobs that must write datasets do so under a
fresh folder below the output root (see :mod:`candlewatch.session`).

Jobs over the feature table take ``features_dir``: a folder in which
:func:`prepared_features` has stored it.  Without one they build the features
from the candles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewatch.functions import timefmt
from candlewatch.functions.joins import join_reference
from candlewatch.functions.ranking import rank_rows
from candlewatch.operators import alerts, backtest, detectors, features, listings, patterns, pieces, quality, ranking, refresh, rescoring, rollup, scores, summaries
from candlewatch.schema import BAR_VALUES, METHODS, SERIES_KEYS
from candlewatch.session import new_run_dir, stored, use_utc
from candlewatch.sources import bars as bars_mod
from candlewatch.sources import csv_datasets, csv_lines, text_files, trade_check, upsert
from candlewatch.sources.versions import VersionedDataset
from candlewatch.sources.tables import clustered_for_write, read_candles, read_table
from candlewatch.streaming import causal_stream

KEYS = list(SERIES_KEYS)


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return bars_mod.current_bars(read_candles(spark, tables_dir))


def _features(spark: SparkSession, tables_dir: str, features_dir: str | None = None) -> DataFrame:
    if features_dir:
        use_utc(spark)
        return spark.read.parquet(features_dir)
    return features.prepared_features(_bars(spark, tables_dir))


# --- bar-level columns --------------------------------------------------------


def hl_spread(spark, tables_dir):
    """Bar range relative to the close, for every current bar."""
    b = _bars(spark, tables_dir)
    return b.select(*KEYS, "timestamp", features.hl_spread(F.col("high"), F.col("low"), F.col("close")).alias("hl_spread"))


def turnover(spark, tables_dir):
    """Traded value (close times volume) of every current bar."""
    b = _bars(spark, tables_dir)
    return b.select(*KEYS, "timestamp", features.turnover(F.col("close"), F.col("volume")).alias("turnover"))


def _change(spark, tables_dir, col):
    ch = features.bar_changes(_bars(spark, tables_dir))
    return ch.select(*KEYS, "timestamp", col)


def price_change(spark, tables_dir):
    """Relative change of the forward-filled close from the previous bar."""
    return _change(spark, tables_dir, "price_change")


def volume_change(spark, tables_dir):
    """Relative change of the forward-filled volume from the previous bar."""
    return _change(spark, tables_dir, "volume_change")


def turnover_change(spark, tables_dir):
    """Signed relative change of the forward-filled turnover from the previous bar."""
    return _change(spark, tables_dir, "turnover_change")


def abs_changes(spark, tables_dir):
    """Magnitudes of the price and volume changes of every bar."""
    ch = features.bar_changes(_bars(spark, tables_dir))
    return ch.select(*KEYS, "timestamp", "price_change_abs", "volume_change_abs")


def hour_of_day(spark, tables_dir):
    """UTC hour of every current bar."""
    b = _bars(spark, tables_dir)
    return b.select(*KEYS, "timestamp", timefmt.hour_of_day(F.col("timestamp")).alias("hour"))


def time_labels(spark, tables_dir):
    """Date-time and time-of-day text labels (UTC) of every current bar."""
    b = _bars(spark, tables_dir)
    ts = F.col("timestamp")
    return b.select(*KEYS, "timestamp", timefmt.datetime_label(ts).alias("datetime_label"), timefmt.time_label(ts).alias("time_label"))


def rolling_price_volatility(spark, tables_dir):
    """Sample deviation of the signed price change over the last 5, 15 and 30 bars."""
    return features.rolling_long(_bars(spark, tables_dir), "price_volatility")


def rolling_volume_mean(spark, tables_dir):
    """Moving average of volume over the last 5, 15 and 30 bars."""
    return features.rolling_long(_bars(spark, tables_dir), "volume_ma")


def rolling_volume_std(spark, tables_dir):
    """Sample deviation of volume over the last 5, 15 and 30 bars."""
    return features.rolling_long(_bars(spark, tables_dir), "volume_std")


# --- raw-row projections -------------------------------------------------------


def ohlcv_projection(spark, tables_dir):
    """Series key, timestamp and the five values of every delivered row."""
    use_utc(spark)
    return bars_mod.ohlcv_projection(read_candles(spark, tables_dir))


def complete_rows(spark, tables_dir):
    """Delivered rows with no null or NaN anywhere (infinities kept)."""
    use_utc(spark)
    return bars_mod.complete_rows(read_candles(spark, tables_dir))


def utc_datetime(spark, tables_dir):
    """Each delivered row's timestamp as a UTC instant."""
    use_utc(spark)
    c = read_candles(spark, tables_dir)
    return c.select(*KEYS, "timestamp", timefmt.utc_datetime(F.col("timestamp")).alias("datetime"))


def local_datetime(spark, tables_dir, zone: str = timefmt.DEFAULT_LOCAL_ZONE):
    """Each delivered row's wall-clock time in ``zone`` (historic offsets)."""
    use_utc(spark)
    c = read_candles(spark, tables_dir)
    return c.select(*KEYS, "timestamp", timefmt.local_datetime(F.col("timestamp"), zone).alias(timefmt.LOCAL_DATETIME_COLUMN))


# --- feature table -----------------------------------------------------------------


def prepared_features(spark, tables_dir, output_dir: str | None = None, piece_days: int | None = None):
    """Store the feature table and read it back: changes, spread, turnover and rolling statistics of complete rows.

    ``output_dir`` is replaced if it exists; by default every run has a folder of its own.  With ``piece_days`` series
    are worked on in pieces of that many days, each by a task of its own, which suits very long ones.
    """
    run = new_run_dir(spark, "prepared_features")
    out = output_dir or f"{run}/features"
    if piece_days:
        built = pieces.prepared_features(_bars(spark, tables_dir), run, days=piece_days)
    else:
        built = _features(spark, tables_dir)
    built.write.mode("overwrite").parquet(out)
    return spark.read.schema(built.schema).parquet(out)


def row_index(spark, tables_dir, features_dir: str | None = None):
    """Zero-based position of each feature row within its series."""
    return _features(spark, tables_dir, features_dir).select(*KEYS, "timestamp", "row_idx")


# --- detectors ---------------------------------------------------------------------------


def zscore_outliers(spark, tables_dir, columns=detectors.OUTLIER_COLUMNS, z: float = 3.0, features_dir: str | None = None):
    return detectors.zscore_outliers(_features(spark, tables_dir, features_dir), columns=columns, z=z)


def iqr_outliers(spark, tables_dir, columns=detectors.OUTLIER_COLUMNS, k: float = 1.5, features_dir: str | None = None):
    return detectors.iqr_outliers(_features(spark, tables_dir, features_dir), columns=columns, k=k)


def flagged_rows(spark, tables_dir, features_dir: str | None = None):
    return detectors.flagged_rows(_features(spark, tables_dir, features_dir))


def price_volatility_anomalies(spark, tables_dir, k: float = 2.5, features_dir: str | None = None):
    return detectors.price_volatility_anomalies(_features(spark, tables_dir, features_dir), k=k)


def volume_volatility_anomalies(spark, tables_dir, k: float = 2.5, features_dir: str | None = None):
    return detectors.volume_volatility_anomalies(_features(spark, tables_dir, features_dir), k=k)


def joint_volatility_anomalies(spark, tables_dir, k: float = 2.5, features_dir: str | None = None):
    return detectors.joint_volatility_anomalies(_features(spark, tables_dir, features_dir), k=k)


def percentile_anomalies(spark, tables_dir, p: float = 95, features_dir: str | None = None):
    return detectors.percentile_anomalies(_features(spark, tables_dir, features_dir), p=p)


def approx_percentile_anomalies(spark, tables_dir, p: float = 95, accuracy: int = 10000, features_dir: str | None = None):
    return detectors.approx_percentile_anomalies(_features(spark, tables_dir, features_dir), p=p, accuracy=accuracy)


def high_volatility_bars(spark, tables_dir, q: float = 0.9, features_dir: str | None = None):
    return detectors.high_volatility_bars(_features(spark, tables_dir, features_dir), q=q)


def rolling_minmax_scale(spark, tables_dir, features_dir: str | None = None):
    return scores.rolling_minmax_scale(_features(spark, tables_dir, features_dir))


def composite_score(spark, tables_dir, features_dir: str | None = None):
    return scores.composite_score(_features(spark, tables_dir, features_dir))


def composite_anomalies(spark, tables_dir, features_dir: str | None = None):
    return scores.composite_anomalies(_features(spark, tables_dir, features_dir))


def trailing_baseline(spark, tables_dir, lookback: int = scores.CAUSAL_LOOKBACK, features_dir: str | None = None):
    return scores.trailing_baseline(_features(spark, tables_dir, features_dir), lookback=lookback)


def causal_score(spark, tables_dir, lookback: int = scores.CAUSAL_LOOKBACK, features_dir: str | None = None):
    return scores.causal_score(_features(spark, tables_dir, features_dir), lookback=lookback)


def causal_anomalies(spark, tables_dir, lookback: int = scores.CAUSAL_LOOKBACK, features_dir: str | None = None):
    return scores.causal_anomalies(_features(spark, tables_dir, features_dir), lookback=lookback)


# --- patterns ---------------------------------------------------------------------------------


def volatility_clusters(spark, tables_dir, q: float = 0.9, min_length: int = patterns.CLUSTER_MIN_LENGTH, include_open: bool = False, features_dir: str | None = None):
    return patterns.volatility_clusters(_features(spark, tables_dir, features_dir), q=q, min_length=min_length, include_open=include_open)


def cluster_count(spark, tables_dir, q: float = 0.9, min_length: int = patterns.CLUSTER_MIN_LENGTH, include_open: bool = False, features_dir: str | None = None):
    return patterns.cluster_count(_features(spark, tables_dir, features_dir), q=q, min_length=min_length, include_open=include_open)


def hourly_profile(spark, tables_dir, features_dir: str | None = None):
    return patterns.hourly_profile(_features(spark, tables_dir, features_dir))


def price_volume_correlation(spark, tables_dir, features_dir: str | None = None):
    return patterns.price_volume_correlation(_features(spark, tables_dir, features_dir))


def hourly_anomaly_counts(spark, tables_dir, features_dir: str | None = None):
    return patterns.hourly_anomaly_counts(_features(spark, tables_dir, features_dir))


def score_histogram(spark, tables_dir, bins: int = patterns.HISTOGRAM_BINS, features_dir: str | None = None):
    return patterns.score_histogram(_features(spark, tables_dir, features_dir), bins=bins)


def series_with_thresholds(spark, tables_dir, features_dir: str | None = None):
    return patterns.series_with_thresholds(_features(spark, tables_dir, features_dir))


# --- summaries -------------------------------------------------------------------------------


def outlier_summary(spark, tables_dir, method: str = "iqr", features_dir: str | None = None):
    return summaries.outlier_summary(_features(spark, tables_dir, features_dir), method=method)


def volatility_summary(spark, tables_dir, k: float = 2.5, features_dir: str | None = None):
    return summaries.volatility_summary(_features(spark, tables_dir, features_dir), k=k)


def percentile_summary(spark, tables_dir, p: float = 95, features_dir: str | None = None):
    return summaries.percentile_summary(_features(spark, tables_dir, features_dir), p=p)


def composite_summary(spark, tables_dir, features_dir: str | None = None):
    return summaries.composite_summary(_features(spark, tables_dir, features_dir))


def causal_summary(spark, tables_dir, features_dir: str | None = None):
    return summaries.causal_summary(_features(spark, tables_dir, features_dir))


# --- listings ----------------------------------------------------------------------------------


def recent_outliers(spark, tables_dir, features_dir: str | None = None):
    return listings.recent_outliers(_features(spark, tables_dir, features_dir))


def recent_percentile_anomalies(spark, tables_dir, features_dir: str | None = None):
    return listings.recent_percentile_anomalies(_features(spark, tables_dir, features_dir))


def top_composite_scores(spark, tables_dir, features_dir: str | None = None):
    return listings.top_composite_scores(_features(spark, tables_dir, features_dir))


def recent_clusters(spark, tables_dir, features_dir: str | None = None):
    return listings.recent_clusters(_features(spark, tables_dir, features_dir))


def recent_causal_anomalies(spark, tables_dir, features_dir: str | None = None):
    return listings.recent_causal_anomalies(_features(spark, tables_dir, features_dir))


def change_sample(spark, tables_dir, n: int = 500, seed: int = listings.CHANGE_SAMPLE_SEED, features_dir: str | None = None):
    return listings.change_sample(_features(spark, tables_dir, features_dir), n=n, seed=seed)


# --- rankings -------------------------------------------------------------------------------------


def method_counts(spark, tables_dir, features_dir: str | None = None):
    return ranking.method_counts(_features(spark, tables_dir, features_dir))


def long_series_counts(spark, tables_dir, piece_days: int = pieces.PIECE_DAYS):
    """The counts of :func:`method_counts` for series of any length: no task ever holds more than a piece of a long series.

    Series with no more bars than a piece can have are counted as they are; longer ones are cut.
    """
    run = new_run_dir(spark, "long_series_counts")
    bars = stored(_bars(spark, tables_dir), f"{run}/bars")
    long = bars.groupBy(*KEYS).agg((F.count(F.lit(1)) > piece_days * pieces.BARS_A_DAY).alias("_is_long")).filter("_is_long")
    marked = join_reference(bars, long, KEYS)
    totals = stored(ranking.totals_of_bars(marked.filter("_is_long is null")), f"{run}/totals")
    if not long.isEmpty():
        cut = pieces.prepared_features(marked.filter("_is_long").drop("_is_long"), run, days=piece_days)
        feats = stored(cut, f"{run}/features")
        totals = totals.unionByName(ranking.flag_totals(pieces.mark_all_methods(feats, run, days=piece_days)))
    return ranking.to_long(totals)


def long_series_clusters(spark, tables_dir, piece_days: int = pieces.PIECE_DAYS, q: float = patterns.HIGH_VOL_QUANTILE, min_length: int = patterns.CLUSTER_MIN_LENGTH, include_open: bool = False):
    """The clusters of :func:`volatility_clusters` for series of any length; a cluster may span several pieces."""
    run = new_run_dir(spark, "long_series_clusters")
    feats = stored(pieces.prepared_features(_bars(spark, tables_dir), run, days=piece_days, columns=["price_change_abs"]), f"{run}/features")
    return pieces.volatility_clusters(feats, run, q, min_length, include_open, days=piece_days)


def venue_method_counts(spark, tables_dir, features_dir: str | None = None):
    """Per venue and method: series with feature rows, their feature rows and their summed anomaly count."""
    return ranking.venue_method_counts(_features(spark, tables_dir, features_dir))


def method_ranking(spark, tables_dir, features_dir: str | None = None):
    return ranking.method_ranking(ranking.method_totals(_features(spark, tables_dir, features_dir)))


def overall_ranking(spark, tables_dir, features_dir: str | None = None):
    return ranking.overall_ranking(ranking.method_totals(_features(spark, tables_dir, features_dir)))


def anomaly_ranking_run(spark, tables_dir):
    """Full ranking run: persist the feature table, write per-series method counts and
    per-method rankings, and rank every series of the candle table by its total.

    Series with 30 or fewer feature rows (or none) are ranked with zero counts and
    status ``too_short`` while the others go on.
    """
    run = new_run_dir(spark, "anomaly_ranking_run")
    bars = _bars(spark, tables_dir)
    feats = features.prepared_features(bars)
    feats.write.parquet(f"{run}/features")
    stored = spark.read.parquet(f"{run}/features")
    ranking.method_totals(stored).write.parquet(f"{run}/method_totals")
    totals = spark.read.parquet(f"{run}/method_totals")
    ranking.to_long(totals).write.parquet(f"{run}/method_counts")
    ranking.method_ranking(totals).write.parquet(f"{run}/method_ranking")
    # Every series of the candle table, also those without feature rows; a keys-only distinct with a map-side step.
    series = read_candles(spark, tables_dir).select(*KEYS).distinct()
    return ranking.ranking_with_status(series, totals)


def trading_pattern_report(spark, tables_dir):
    """Per-series pattern profile; also writes the hourly profile and the volatility clusters."""
    run = new_run_dir(spark, "trading_pattern_report")
    feats = _features(spark, tables_dir)
    feats.write.parquet(f"{run}/features")
    stored = spark.read.parquet(f"{run}/features")
    patterns.hourly_profile(stored).write.parquet(f"{run}/hourly_profile")
    patterns.volatility_clusters(stored).write.parquet(f"{run}/volatility_clusters")
    return patterns.trading_pattern_profile(stored)


# --- data quality and the current-bar table ------------------------------------------------------


def bar_quality_audit(spark, tables_dir):
    """Per-series counts of repeats, revisions, late rows, bad bars and time gaps."""
    use_utc(spark)
    return quality.bar_quality_audit(read_candles(spark, tables_dir))


def candle_upsert(spark, tables_dir, batches: int = 2, table_dir: str | None = None):
    """Merge the delivered candles into a current-bar table in ``batches`` arrival-ordered slices.

    ``table_dir`` is the table to merge into, created if there is none; by default every run has a table of its own.

    The table is partitioned by bar date; each slice is merged into it in place,
    rewriting only the dates the slice touches (late bars touch a few recent dates).
    The result is the final table.
    """
    use_utc(spark)
    candles = read_candles(spark, tables_dir)
    run = new_run_dir(spark, "candle_upsert")
    lo, hi = candles.agg(F.unix_micros(F.min("received_at")), F.unix_micros(F.max("received_at"))).first()
    lo, hi = lo or 0, hi or 0
    micros = F.unix_micros(F.col("received_at"))
    slice_no = F.least(F.lit(batches - 1), F.floor((micros - F.lit(lo)) * F.lit(batches) / F.lit(hi - lo + 1)).cast("int"))
    sliced = candles.withColumn("_slice", slice_no)
    table = table_dir or f"{run}/bars"
    exists = upsert.bar_table_exists(spark, table)
    for i in range(batches):
        upsert.merge_into(spark, table, sliced.filter(F.col("_slice") == i).drop("_slice"), f"{run}/staging-{i}", exists=exists or i > 0)
    return upsert.read_bar_table(spark, table).select(*upsert.MERGED_COLUMNS)


def bar_table_versions(spark, tables_dir, keep: int = 3, table_dir: str | None = None):
    """Publish the current-bar table as a new version after each month's deliveries and report on every version.

    The newest ``keep`` versions in ``table_dir`` can be read by number (see :mod:`candlewatch.sources.versions`); older
    ones are withdrawn.  By default every run has a table of its own.
    """
    use_utc(spark)
    candles = read_candles(spark, tables_dir)
    versions = VersionedDataset(spark, table_dir or new_run_dir(spark, "bar_table_versions"))
    month = F.trunc("received_at", "month")
    published = []
    for (first,) in candles.select(month.alias("month")).distinct().orderBy("month").collect():  # bounded by the calendar
        current = spark.read.parquet(versions.path()) if versions.numbers() else None
        received = F.col("received_at")
        deliveries = candles.filter((received >= F.lit(first)) & (received < F.add_months(F.lit(first), 1)))
        merged = upsert.merge_with_changes(current, deliveries)
        number = versions.publish(merged.write.parquet)
        changes = spark.read.parquet(versions.path(number)).agg(
            F.count(F.lit(1)), F.count_if(F.col("change") == "new"), F.count_if(F.col("change") == "revised")
        )
        published.append((number, first, *changes.first()))
        versions.keep_newest(keep)
    readable = versions.numbers()
    return spark.createDataFrame(
        [(*row, row[0] in readable) for row in published],
        "version int, month date, n_bars long, new_bars long, revised_bars long, readable boolean",
    )


def delivery_refresh(spark, tables_dir, results_dir: str | None = None):
    """Apply the deliveries that ``results_dir`` does not know yet, and return every series' counts after each delivery.

    Each run adds its rows to the stored results at once or not at all, so it can be repeated at any time.  By default
    every run starts anew in a folder of its own.
    """
    use_utc(spark)
    results = VersionedDataset(spark, results_dir or new_run_dir(spark, "delivery_refresh"))
    read = lambda: spark.read.parquet(*[results.path(number) for number in results.numbers()])
    earlier = read() if results.numbers() else None
    rows = refresh.counts_after_deliveries(read_candles(spark, tables_dir), earlier)
    results.publish(rows.write.parquet)
    return read()


def causal_rescore(spark, tables_dir, since=None, scores_dir: str | None = None):
    """Causal scores after the deliveries received from ``since`` on; only the rows they can affect are scored again.

    ``since`` is by default the start of the last UTC date with deliveries.  ``scores_dir`` holds the score table as of
    then (:func:`candlewatch.operators.rescoring.score_table`); without one it is built first.
    """
    use_utc(spark)
    run = new_run_dir(spark, "causal_rescore")
    candles = read_candles(spark, tables_dir)
    since = F.lit(since or candles.agg(F.date_trunc("day", F.max("received_at"))).first()[0]).cast("timestamp")
    if scores_dir:
        earlier = spark.read.parquet(scores_dir)
    else:
        known = bars_mod.current_bars(candles.filter(F.col("received_at") < since))
        earlier = stored(rescoring.score_table(features.prepared_features(known)), f"{run}/earlier")
    changed = candles.filter(F.col("received_at") >= since).select(*KEYS, "timestamp").distinct()
    # Only series with deliveries are looked at again, so the rows of others need not be merged.
    touched = join_reference(candles, changed.select(*KEYS).distinct(), KEYS, how="inner")
    scored = rescoring.rescored(earlier, bars_mod.current_bars(touched), changed, run)
    return scored.select(*KEYS, "timestamp", "row_idx", "realtime_anomaly_score", "realtime_anomaly_flag", "rescored")


# --- CSV datasets --------------------------------------------------------------------------------


def csv_candle_sink(spark, tables_dir, output_dir: str | None = None):
    """Write current bars as a CSV dataset (header, one folder per symbol) and read it back.

    The dataset is published as the newest version in ``output_dir`` (see :mod:`candlewatch.sources.versions`), so
    earlier output stays readable until the new one is complete; by default every run has a folder of its own.
    """
    cols = [*KEYS, "timestamp", *BAR_VALUES]
    bars = _bars(spark, tables_dir).select(*cols)
    versions = VersionedDataset(spark, output_dir or new_run_dir(spark, "csv_candle_sink"))
    versions.publish(lambda folder: csv_datasets.write_bars_csv(bars, folder))
    return csv_datasets.read_bars_csv(spark, versions.path(), cols)


def local_time_export(spark, tables_dir, zone: str = timefmt.DEFAULT_LOCAL_ZONE, output_dir: str | None = None):
    """Write current bars with their local wall-clock column as CSV (one folder per symbol) and read it back.

    Candles that already carry that column keep it.  The dataset is published as the newest version in ``output_dir``;
    by default every run has a folder of its own.
    """
    use_utc(spark)
    candles = read_candles(spark, tables_dir)
    given = [c for c in candles.columns if c == timefmt.LOCAL_DATETIME_COLUMN]
    bars = bars_mod.current_bars(candles, carried=given)
    if given:
        bars = bars.withColumn(given[0], F.col(given[0]).try_cast("timestamp_ntz"))
    bars = csv_datasets.local_datetime_backfill(bars, zone)
    cols = [*KEYS, "timestamp", timefmt.LOCAL_DATETIME_COLUMN, *BAR_VALUES]
    versions = VersionedDataset(spark, output_dir or new_run_dir(spark, "local_time_export"))
    versions.publish(lambda folder: csv_datasets.write_bars_csv(bars.select(*cols), folder))
    return csv_datasets.read_bars_csv(spark, versions.path(), cols)


def local_datetime_backfill(spark, tables_dir, zone: str = timefmt.DEFAULT_LOCAL_ZONE):
    """Delivered candles with the local wall-clock column right after ``timestamp`` (added once)."""
    use_utc(spark)
    return csv_datasets.local_datetime_backfill(read_candles(spark, tables_dir), zone)


# --- raw CSV exports ------------------------------------------------------------------------------


def _csv_tables(spark, tables_dir):
    use_utc(spark)
    return read_table(spark, tables_dir, "candle_files"), read_table(spark, tables_dir, "csv_lines")


def csv_candle_scan(spark, tables_dir, path: str | None = None):
    """Typed rows of one export (by default the first registered one that is usable)."""
    files, lines = _csv_tables(spark, tables_dir)
    if path is None:
        usable = csv_lines.file_validity(lines).filter("fields_ok")
        path = files.join(usable, "path", "left_semi").agg(F.min("path")).first()[0]
    return csv_lines.csv_candle_scan(lines, path)


def symbol_file_scan(spark, tables_dir):
    """All registered exports in one scan, labelled with venue and symbol."""
    files, lines = _csv_tables(spark, tables_dir)
    return csv_lines.symbol_file_scan(files, lines)


def file_ingest_status(spark, tables_dir):
    """One status row per registered export: missing, malformed, too_short or ok.

    The lines are parsed once into a stored table that the validity check, the
    usable rows and the feature-row counts all read.
    """
    files, lines = _csv_tables(spark, tables_dir)
    typed, validity, rows = _parsed_once(spark, files, lines, new_run_dir(spark, "file_ingest_status"))
    return csv_lines.file_status(files, lines, typed, validity, rows)


def _parsed_once(spark, files, lines, run):
    """Parse the export lines once into ``run/typed_lines`` and derive validity and usable rows from it."""
    csv_lines.headers(lines).write.parquet(f"{run}/headers")
    heads = spark.read.parquet(f"{run}/headers")
    csv_lines.typed_lines(lines, heads).write.parquet(f"{run}/typed_lines")
    typed = spark.read.parquet(f"{run}/typed_lines")
    validity = csv_lines.file_validity(lines, typed, heads)
    return typed, validity, csv_lines.csv_candle_rows(files, lines, typed, validity)


def csv_candle_ingest(spark, tables_dir):
    """Ingest usable exports into a candle table partitioned by symbol, with a status report beside it.

    The lines are parsed once into a stored table; the candle rows (with their
    file and line number) and the status report are both derived from it.
    """
    files, lines = _csv_tables(spark, tables_dir)
    run = new_run_dir(spark, "csv_candle_ingest")
    typed, validity, rows = _parsed_once(spark, files, lines, run)
    rows = rows.select("path", "line_no", *KEYS, "timestamp", *BAR_VALUES)
    clustered_for_write(rows, "symbol", ["venue", "timestamp"]).write.partitionBy("symbol").parquet(f"{run}/candles")
    # An empty symbol has a folder without a name, which reads back as null.
    stored = spark.read.schema(rows.schema).parquet(f"{run}/candles").withColumn("symbol", F.coalesce("symbol", F.lit("")))
    csv_lines.file_status(files, lines, typed, validity, stored).write.parquet(f"{run}/file_status")
    return stored.select(*KEYS, "timestamp", *BAR_VALUES)


def _export_counts(spark, files, lines, run):
    """Status and the five anomaly counts of every registered export; all zeros unless its status is ok."""
    typed, validity, rows = _parsed_once(spark, files, lines, run)
    totals = stored(ranking.totals_of_lines(rows, csv_lines.FILE_KEY), f"{run}/totals")
    status = csv_lines.file_status(files, lines, typed, validity, feature_rows=totals, carried=METHODS)
    ok = F.col("status") == "ok"
    return status.select(
        "path", "venue", "symbol", "status",
        *[F.when(ok, F.coalesce(F.col(m), F.lit(0))).otherwise(F.lit(0)).cast("long").alias(m) for m in METHODS],
    )


def symbol_status_counts(spark, tables_dir):
    """Per registered export and method: status and anomaly count (zeros unless the file is ok)."""
    files, lines = _csv_tables(spark, tables_dir)
    counts = _export_counts(spark, files, lines, new_run_dir(spark, "symbol_status_counts"))
    return ranking.to_long(counts, keys=("path", "venue", "symbol", "status"))


def export_refresh(spark, tables_dir, results_dir: str | None = None):
    """Parse and count only the exports that are new or changed since the last run, and return all registered ones.

    ``results_dir`` keeps the counts of every file with the digest of its lines.  Files that are gone or no longer
    registered leave it.  ``refreshed`` marks the files that this run has parsed.  A run shows its results at once or not
    at all, so it can be repeated at any time.  By default every run starts anew in a folder of its own.
    """
    files, lines = _csv_tables(spark, tables_dir)
    run = new_run_dir(spark, "export_refresh")
    results = VersionedDataset(spark, results_dir or f"{run}/results")
    present = stored(csv_lines.file_digests(lines.join(files, "path", "left_semi")), f"{run}/digests")
    earlier = spark.read.parquet(results.path()) if results.numbers() else None
    changed = present if earlier is None else present.join(earlier, ["path", "digest"], "left_anti")
    counts = _export_counts(spark, files.join(changed, "path", "left_semi"), lines.join(changed, "path", "left_semi"), run)
    rows = counts.join(changed, "path").select("path", "digest", "status", *METHODS, F.lit(True).alias("refreshed"))
    if earlier is not None:
        rows = rows.unionByName(earlier.join(present, ["path", "digest"], "left_semi").withColumn("refreshed", F.lit(False)))
    results.publish(rows.write.parquet)
    known = files.select("path", "venue", "symbol").join(spark.read.parquet(results.path()), "path", "left")
    return known.select(
        "path", "venue", "symbol", F.coalesce("status", F.lit("missing")).alias("status"),
        *[F.coalesce(m, F.lit(0)).alias(m) for m in METHODS], F.coalesce("refreshed", F.lit(False)).alias("refreshed"),
    )


def export_folder_ranking(spark, files: DataFrame, folder: str, output_dir: str | None = None):
    """Rank the CSV exports in ``folder`` by their anomalies over all five methods.

    ``files`` registers them (``path`` below the folder, ``venue``, ``symbol``).  Files that are missing, malformed or
    too short rank with zeros; unregistered ones are ignored.  The ranking within each method is written to
    ``method_ranking`` below ``output_dir``, replacing an earlier one; by default every run has a folder of its own.
    """
    use_utc(spark)
    run = new_run_dir(spark, "export_folder_ranking")
    lines = text_files.read_text_files(spark, folder, f"{run}/lines")
    _export_counts(spark, files, lines, run).write.parquet(f"{run}/counts")
    counts = spark.read.parquet(f"{run}/counts")
    ties = [F.col(c).asc() for c in ("symbol", "venue", "path")]
    by_method = rank_rows(ranking.to_long(counts, keys=("path", "venue", "symbol", "status")), [F.col("anomaly_count").desc(), *ties], ["method"])
    by_method.write.mode("overwrite").parquet(f"{output_dir or run}/method_ranking")
    ranked = rank_rows(ranking.with_total(counts), [F.col("total").desc(), *ties])
    return ranked.select("rank", "path", "venue", "symbol", "status", "total", *METHODS)


def export_local_time_rewrite(spark, tables_dir, zone: str = timefmt.DEFAULT_LOCAL_ZONE, output_dir: str | None = None):
    """Write every CSV export anew with its local time after ``timestamp``, and return the lines of the new files.

    The files are published together as the newest version in ``output_dir``, which holds no file of an earlier run; by
    default every run has a folder of its own.
    """
    use_utc(spark)
    run = new_run_dir(spark, "export_local_time_rewrite")
    csv_lines.with_local_time_field(read_table(spark, tables_dir, "csv_lines"), zone).write.parquet(f"{run}/lines")
    lines = spark.read.parquet(f"{run}/lines")
    VersionedDataset(spark, output_dir or f"{run}/exports").publish(lambda folder: text_files.write_text_files(lines, folder))
    return lines


# --- streaming -------------------------------------------------------------------------------------


def stream_causal_scores(spark, tables_dir, slice_rows: int | None = None):
    """Score the candle table as a stream with per-series state and return the appended sink rows.

    The candles are fed in arrival order in slices of about ``slice_rows`` rows, however the table is cut into files.  By
    default a slice grows with the number of series.
    """
    use_utc(spark)
    run = new_run_dir(spark, "stream_causal_scores")
    causal_stream.replay_candles(read_candles(spark, tables_dir), f"{run}/arrivals", f"{run}/sink", f"{run}/checkpoint", slice_rows)
    return causal_stream.read_scored(spark, f"{run}/sink")


def stream_late_bar_scores(spark, tables_dir, late_minutes: int = 60, slice_rows: int | None = None):
    """Score the candle table as a stream in which every bar waits ``late_minutes`` for late and revised deliveries."""
    use_utc(spark)
    run = new_run_dir(spark, "stream_late_bar_scores")
    causal_stream.replay_candles(read_candles(spark, tables_dir), f"{run}/arrivals", f"{run}/sink", f"{run}/checkpoint", slice_rows, late_minutes)
    return causal_stream.read_scored(spark, f"{run}/sink")


# --- venue-local time --------------------------------------------------------------------------------


def venue_local_datetime(spark, tables_dir):
    """Each current bar's wall-clock time in its own venue's home zone (``venues.zone``).

    Venues missing from the venue table keep a null zone and a null local time.
    """
    bars = _bars(spark, tables_dir)
    venues = read_table(spark, tables_dir, "venues").select("venue", "zone")
    joined = join_reference(bars.select(*KEYS, "timestamp"), venues, ["venue"])
    return joined.select(*KEYS, "timestamp", "zone", timefmt.local_datetime_in(F.col("timestamp"), F.col("zone")).alias("local_datetime"))


def venue_hourly_profile(spark, tables_dir, features_dir: str | None = None):
    """Hourly profile of the feature rows by the hour of day in each venue's home zone."""
    zones = read_table(spark, tables_dir, "venues")
    return patterns.venue_hourly_profile(_features(spark, tables_dir, features_dir), zones)


def gap_report(spark, tables_dir):
    """Each outage of each series: first and last missing minute and how many minutes are missing."""
    return quality.gap_report(_bars(spark, tables_dir))


# --- alerts and longer bars ---------------------------------------------------------------------------


def anomaly_event_table(spark, tables_dir, features_dir: str | None = None):
    """Every bar that at least one of the five methods flags, with the flag of each method."""
    return alerts.anomaly_event_table(_features(spark, tables_dir, features_dir))


def alert_aftermath(spark, tables_dir, horizons=alerts.HORIZONS, features_dir: str | None = None):
    """How far prices move after alerts and after calm bars, per series and horizon."""
    return alerts.alert_aftermath(_features(spark, tables_dir, features_dir), horizons)


def market_wide_anomalies(spark, tables_dir, features_dir: str | None = None):
    """How many series raise an alert in the same minute."""
    return alerts.market_wide_anomalies(_features(spark, tables_dir, features_dir))


def alert_revision_audit(spark, tables_dir):
    """Every alert, and whether later revisions of the bars kept it, retracted it or raised it anew."""
    use_utc(spark)
    return alerts.alert_revision_audit(read_candles(spark, tables_dir))


def bar_rollup(spark, tables_dir, minutes=rollup.INTERVAL_MINUTES):
    """Current bars rolled up to longer bars."""
    return rollup.bar_rollup(_bars(spark, tables_dir), minutes)


def live_threshold_backtest(spark, tables_dir, features_dir: str | None = None):
    """Flags per day under thresholds known at the time, beside those under thresholds of the whole series."""
    run = new_run_dir(spark, "live_threshold_backtest")
    return backtest.live_threshold_backtest(_features(spark, tables_dir, features_dir), run_dir=run)


def export_trade_check(spark, tables_dir):
    """Minutes at which an export's trade count and the delivered one disagree."""
    return trade_check.trade_count_problems(*_csv_tables(spark, tables_dir), read_table(spark, tables_dir, "trade_counts"))
