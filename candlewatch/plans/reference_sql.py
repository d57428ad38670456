"""Plain SQL statements of what the bar, feature, detector and summary queries return.

They are written for DuckDB over the parquet tables registered as views under
their own names (``candles``, ``candle_files``, ``csv_lines``, ``trade_counts``, ``venues``) and serve as an
independent statement of each result: the tests run them next to the Spark jobs
and compare.  They are not used by the jobs themselves.
"""

from __future__ import annotations

KEYS = "venue, symbol"
SERIES = "PARTITION BY venue, symbol ORDER BY timestamp"
FEATURE_ORDER = "PARTITION BY venue, symbol ORDER BY row_idx"


def _div(a: str, b: str) -> str:
    """a / b; signed infinity for a non-zero a over zero; null for 0/0 or a null side."""
    return f"(CASE WHEN ({b}) <> 0 THEN ({a}) / ({b}) WHEN ({b}) = 0 AND ({a}) <> 0 THEN sign({a}) * 'inf'::DOUBLE END)"


def _nan_null(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


def _full(stat: str, x: str, n: int) -> str:
    frame = f"({SERIES} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"(CASE WHEN sum(CASE WHEN isfinite({x}) THEN 1 ELSE 0 END) OVER {frame} = {n} THEN {stat}({x}) OVER {frame} END)"


# Current bars: latest delivery per (venue, symbol, timestamp), NaN as null.
BARS_CTE = f"""
bars AS (
  SELECT venue, symbol, timestamp,
         {_nan_null('open')} AS open, {_nan_null('high')} AS high, {_nan_null('low')} AS low,
         {_nan_null('close')} AS close, {_nan_null('volume')} AS volume
  FROM (SELECT *, row_number() OVER (PARTITION BY venue, symbol, timestamp ORDER BY received_at DESC) AS rn FROM candles)
  WHERE rn = 1
)"""

# Bars with forward-filled values, changes, spread and turnover.
CHANGES_CTE = BARS_CTE + f""",
filled AS (
  SELECT *, close * volume AS turnover,
         last_value(close IGNORE NULLS) OVER ({SERIES} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close_f,
         last_value(volume IGNORE NULLS) OVER ({SERIES} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS volume_f,
         last_value(close * volume IGNORE NULLS) OVER ({SERIES} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS turnover_f
  FROM bars
),
lagged AS (
  SELECT *, lag(close_f) OVER ({SERIES}) AS close_p, lag(volume_f) OVER ({SERIES}) AS volume_p,
         lag(turnover_f) OVER ({SERIES}) AS turnover_p
  FROM filled
),
changes AS (
  SELECT venue, symbol, timestamp, open, high, low, close, volume,
         {_div('close_f', 'close_p')} - 1 AS price_change,
         abs({_div('close_f', 'close_p')} - 1) AS price_change_abs,
         {_div('high - low', 'close')} AS hl_spread,
         {_div('volume_f', 'volume_p')} - 1 AS volume_change,
         abs({_div('volume_f', 'volume_p')} - 1) AS volume_change_abs,
         turnover,
         {_div('turnover_f', 'turnover_p')} - 1 AS turnover_change
  FROM lagged
)"""

_ROLLING = ",\n         ".join(
    [f"{_full('stddev_samp', 'price_change', n)} AS price_volatility_{n}m" for n in (5, 15, 30)]
    + [f"{_full('avg', 'volume', n)} AS volume_ma_{n}m" for n in (5, 15, 30)]
    + [f"{_full('stddev_samp', 'volume', n)} AS volume_std_{n}m" for n in (5, 15, 30)]
)

FEATURE_COLUMNS = (
    "timestamp, open, high, low, close, volume, datetime, price_change, price_change_abs, hl_spread, "
    "volume_change, volume_change_abs, turnover, turnover_change, "
    "price_volatility_5m, price_volatility_15m, price_volatility_30m, volume_ma_5m, volume_ma_15m, volume_ma_30m, "
    "volume_std_5m, volume_std_15m, volume_std_30m"
)

# The prepared feature table: complete rows numbered from 0 per series.
FEATURES_CTE = CHANGES_CTE + f""",
rolled AS (
  SELECT *, epoch_ms(timestamp) AS datetime,
         {_ROLLING}
  FROM changes
),
feat AS (
  SELECT {KEYS}, {FEATURE_COLUMNS}, row_number() OVER ({SERIES}) - 1 AS row_idx
  FROM rolled
  WHERE {' AND '.join(c.strip() + ' IS NOT NULL' for c in FEATURE_COLUMNS.split(','))}
)"""


def _quantile_flags(long_cte: str, q: str, label: str) -> str:
    return f"""
{long_cte},
thr AS (SELECT {KEYS}, {label}, quantile_cont(value, {q}) AS threshold FROM long GROUP BY ALL)
SELECT l.venue, l.symbol, l.timestamp, l.row_idx, l.{label}, l.value, t.threshold,
       coalesce(NOT isnan(t.threshold) AND l.value > t.threshold, false) AS is_anomaly
FROM long l JOIN thr t USING (venue, symbol, {label})"""


_PCT_FEATURES = ("price_change_abs", "volume_change_abs", "hl_spread", "turnover_change")
PERCENTILE_LONG_CTE = "long AS (" + " UNION ALL ".join(
    f"SELECT venue, symbol, timestamp, row_idx, '{f}' AS feature, {f} AS value FROM feat" for f in _PCT_FEATURES
) + ")"
OUTLIER_LONG_CTE = "long AS (" + " UNION ALL ".join(
    f"SELECT venue, symbol, timestamp, row_idx, '{c}' AS \"column\", {c} AS value FROM feat"
    for c in ("price_change_abs", "volume_change_abs")
) + ")"

IQR_CTE = f"""{OUTLIER_LONG_CTE},
quart AS (
  SELECT {KEYS}, "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM long GROUP BY ALL
),
fences AS (SELECT {KEYS}, "column", q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM quart),
iqr AS (
  SELECT l.venue, l.symbol, l.timestamp, l.row_idx, l."column", l.value,
         coalesce((NOT isnan(f.lower) AND l.value < f.lower) OR (NOT isnan(f.upper) AND l.value > f.upper), false) AS is_outlier
  FROM long l JOIN fences f USING (venue, symbol, "column")
)"""

VOLATILITY_CTE = ",\nvol AS (" + " UNION ALL ".join(
    f"""SELECT venue, symbol, timestamp, row_idx, {n} AS window_size,
       avg(price_volatility_{n}m) OVER (PARTITION BY venue, symbol) + 2.5 * stddev_samp(price_volatility_{n}m) OVER (PARTITION BY venue, symbol) AS price_threshold,
       avg(volume_std_{n}m) OVER (PARTITION BY venue, symbol) + 2.5 * stddev_samp(volume_std_{n}m) OVER (PARTITION BY venue, symbol) AS volume_threshold,
       price_volatility_{n}m AS pv, volume_std_{n}m AS vs
  FROM feat""" for n in (5, 15, 30)
) + f"""),
volflags AS (
  SELECT *, coalesce(NOT isnan(price_threshold) AND pv > price_threshold, false) AS price_flag,
            coalesce(NOT isnan(volume_threshold) AND vs > volume_threshold, false) AS volume_flag
  FROM vol
)"""

_FIN = "(CASE WHEN isfinite({0}) THEN {0} END)"
SCORED_CTE = FEATURES_CTE + f""",
bounds AS (
  SELECT *,
    {", ".join(f"min({_FIN.format(c)}) OVER ({FEATURE_ORDER} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS lo_{c}, max({_FIN.format(c)}) OVER ({FEATURE_ORDER} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS hi_{c}" for c in ("price_change_abs", "volume_change_abs", "hl_spread"))}
  FROM feat
),
scaled AS (
  SELECT *,
    {", ".join(f"CASE WHEN lo_{c} IS NULL THEN 0.0 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c} + 1e-8) END AS {n}" for c, n in (("price_change_abs", "price_scaled"), ("volume_change_abs", "volume_scaled"), ("hl_spread", "spread_scaled")))}
  FROM bounds
),
scored AS (
  SELECT *, price_scaled * 0.4 + volume_scaled * 0.4 + spread_scaled * 0.2 AS anomaly_score,
         quantile_cont(price_scaled * 0.4 + volume_scaled * 0.4 + spread_scaled * 0.2, 0.95) OVER (PARTITION BY venue, symbol) AS composite_threshold
  FROM scaled
),
composite AS (
  SELECT *, coalesce(NOT isnan(composite_threshold) AND anomaly_score > composite_threshold, false) AS is_anomaly FROM scored
),
base AS (
  SELECT *,
    CASE WHEN row_idx >= 30 THEN avg(price_change_abs) OVER ({FEATURE_ORDER} ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) END AS price_mean,
    CASE WHEN row_idx >= 30 THEN stddev_samp(price_change_abs) OVER ({FEATURE_ORDER} ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) END AS price_std,
    CASE WHEN row_idx >= 30 THEN avg(volume) OVER ({FEATURE_ORDER} ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) END AS volume_mean,
    CASE WHEN row_idx >= 30 THEN stddev_samp(volume) OVER ({FEATURE_ORDER} ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) END AS volume_std
  FROM feat
),
causal AS (
  SELECT *, CASE WHEN row_idx >= 30 THEN least(1.0,
           (abs(price_change_abs - price_mean) / (price_std + 1e-8) * 0.6 + abs(volume - volume_mean) / (volume_std + 1e-8) * 0.4) / 5.0)
         END AS realtime_anomaly_score
  FROM base
)"""

HL_SPREAD_SQL = f"WITH {BARS_CTE} SELECT venue, symbol, timestamp, {_div('high - low', 'close')} AS hl_spread FROM bars"
TURNOVER_SQL = f"WITH {BARS_CTE} SELECT venue, symbol, timestamp, close * volume AS turnover FROM bars"
PRICE_CHANGE_SQL = f"WITH {CHANGES_CTE} SELECT venue, symbol, timestamp, price_change FROM changes"
VOLUME_CHANGE_SQL = f"WITH {CHANGES_CTE} SELECT venue, symbol, timestamp, volume_change FROM changes"
TURNOVER_CHANGE_SQL = f"WITH {CHANGES_CTE} SELECT venue, symbol, timestamp, turnover_change FROM changes"
ABS_CHANGES_SQL = f"WITH {CHANGES_CTE} SELECT venue, symbol, timestamp, price_change_abs, volume_change_abs FROM changes"
HOUR_OF_DAY_SQL = f"WITH {BARS_CTE} SELECT venue, symbol, timestamp, CAST(hour(epoch_ms(timestamp)) AS INTEGER) AS hour FROM bars"
TIME_LABELS_SQL = (
    f"WITH {BARS_CTE} SELECT venue, symbol, timestamp, strftime(epoch_ms(timestamp), '%Y-%m-%d %H:%M:%S') AS datetime_label, "
    "strftime(epoch_ms(timestamp), '%H:%M:%S') AS time_label FROM bars"
)
COMPLETE_ROWS_SQL = (
    "SELECT * FROM candles WHERE venue IS NOT NULL AND symbol IS NOT NULL AND timestamp IS NOT NULL AND received_at IS NOT NULL AND "
    + " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in ("open", "high", "low", "close", "volume"))
)
OHLCV_PROJECTION_SQL = "SELECT venue, symbol, timestamp, open, high, low, close, volume FROM candles"
UTC_DATETIME_SQL = "SELECT venue, symbol, timestamp, epoch_ms(timestamp) AS datetime FROM candles"
CANDLE_UPSERT_SQL = (
    "SELECT venue, symbol, timestamp, open, high, low, close, volume, received_at FROM "
    "(SELECT *, row_number() OVER (PARTITION BY venue, symbol, timestamp ORDER BY received_at DESC) AS rn FROM candles) WHERE rn = 1"
)
CSV_CANDLE_SINK_SQL = f"WITH {BARS_CTE} SELECT * FROM bars"

PREPARED_FEATURES_SQL = f"WITH {FEATURES_CTE} SELECT * FROM feat"
ROW_INDEX_SQL = f"WITH {FEATURES_CTE} SELECT venue, symbol, timestamp, row_idx FROM feat"


def _rolling_long(stat: str) -> str:
    parts = " UNION ALL ".join(f"SELECT venue, symbol, timestamp, {n} AS window_size, {stat}_{n}m AS {stat} FROM rolled" for n in (5, 15, 30))
    return f"WITH {FEATURES_CTE} {parts}"


ROLLING_PRICE_VOLATILITY_SQL = _rolling_long("price_volatility")
ROLLING_VOLUME_MEAN_SQL = _rolling_long("volume_ma")
ROLLING_VOLUME_STD_SQL = _rolling_long("volume_std")

ZSCORE_OUTLIERS_SQL = f"""WITH {FEATURES_CTE}, {OUTLIER_LONG_CTE},
stats AS (
  SELECT {KEYS}, "column", avg(value) AS m, stddev_samp(value) AS s, count(*) FILTER (WHERE NOT isfinite(value)) AS n_inf
  FROM long GROUP BY ALL
)
SELECT l.venue, l.symbol, l.timestamp, l.row_idx, l."column", l.value,
       coalesce(st.n_inf = 0 AND isfinite(st.m) AND isfinite(st.s) AND st.s > 0 AND abs(l.value - st.m) / st.s > 3, false) AS is_outlier
FROM long l JOIN stats st USING (venue, symbol, "column")"""

IQR_OUTLIERS_SQL = f"WITH {FEATURES_CTE}, {IQR_CTE} SELECT * FROM iqr"
FLAGGED_ROWS_SQL = f'WITH {FEATURES_CTE}, {IQR_CTE} SELECT venue, symbol, "column", row_idx, timestamp, value FROM iqr WHERE is_outlier'

PERCENTILE_ANOMALIES_SQL = f"WITH {FEATURES_CTE}, " + _quantile_flags(PERCENTILE_LONG_CTE, "0.95", "feature")

HIGH_VOLATILITY_BARS_SQL = f"""WITH {FEATURES_CTE},
thr AS (SELECT {KEYS}, quantile_cont(price_change_abs, 0.9) AS threshold FROM feat GROUP BY ALL)
SELECT f.venue, f.symbol, f.timestamp, f.row_idx, t.threshold,
       coalesce(NOT isnan(t.threshold) AND f.price_change_abs > t.threshold, false) AS is_high
FROM feat f JOIN thr t USING (venue, symbol)"""

PRICE_VOLATILITY_ANOMALIES_SQL = (
    f"WITH {FEATURES_CTE}{VOLATILITY_CTE} SELECT venue, symbol, timestamp, row_idx, window_size, "
    "price_threshold AS threshold, price_flag AS is_anomaly FROM volflags"
)
VOLUME_VOLATILITY_ANOMALIES_SQL = (
    f"WITH {FEATURES_CTE}{VOLATILITY_CTE} SELECT venue, symbol, timestamp, row_idx, window_size, "
    "volume_threshold AS threshold, volume_flag AS is_anomaly FROM volflags"
)
JOINT_VOLATILITY_ANOMALIES_SQL = (
    f"WITH {FEATURES_CTE}{VOLATILITY_CTE} SELECT venue, symbol, timestamp, row_idx, window_size, "
    "price_flag, volume_flag, price_flag AND volume_flag AS is_anomaly FROM volflags"
)
VOLATILITY_SUMMARY_SQL = f"""WITH {FEATURES_CTE}{VOLATILITY_CTE}
SELECT venue, symbol, window_size, any_value(price_threshold) AS price_threshold, any_value(volume_threshold) AS volume_threshold,
       count(*) FILTER (WHERE price_flag) AS price_count, count(*) FILTER (WHERE volume_flag) AS volume_count,
       count(*) FILTER (WHERE price_flag AND volume_flag) AS joint_count,
       100.0 * count(*) FILTER (WHERE price_flag) / count(*) AS price_pct,
       100.0 * count(*) FILTER (WHERE volume_flag) / count(*) AS volume_pct,
       100.0 * count(*) FILTER (WHERE price_flag AND volume_flag) / count(*) AS joint_pct
FROM volflags GROUP BY venue, symbol, window_size"""

ROLLING_MINMAX_SCALE_SQL = f"WITH {SCORED_CTE} SELECT venue, symbol, timestamp, price_scaled, volume_scaled, spread_scaled FROM scaled"
COMPOSITE_SCORE_SQL = f"WITH {SCORED_CTE} SELECT venue, symbol, timestamp, anomaly_score FROM scored"
COMPOSITE_ANOMALIES_SQL = (
    f"WITH {SCORED_CTE} SELECT venue, symbol, timestamp, row_idx, anomaly_score, composite_threshold AS threshold, is_anomaly FROM composite"
)
COMPOSITE_SUMMARY_SQL = f"""WITH {SCORED_CTE}
SELECT venue, symbol, avg(anomaly_score) AS mean_score, max(anomaly_score) AS max_score, any_value(composite_threshold) AS threshold,
       count(*) FILTER (WHERE is_anomaly) AS anomaly_count, 100.0 * count(*) FILTER (WHERE is_anomaly) / count(*) AS anomaly_pct
FROM composite GROUP BY venue, symbol"""
TRAILING_BASELINE_SQL = (
    f"WITH {SCORED_CTE} SELECT venue, symbol, timestamp, price_mean, price_std, volume_mean, volume_std FROM base WHERE row_idx >= 30"
)
CAUSAL_SCORE_SQL = f"WITH {SCORED_CTE} SELECT venue, symbol, timestamp, row_idx, realtime_anomaly_score FROM causal"
CAUSAL_ANOMALIES_SQL = (
    f"WITH {SCORED_CTE} SELECT venue, symbol, timestamp, row_idx, realtime_anomaly_score, "
    "realtime_anomaly_score > 0.7 AS realtime_anomaly_flag FROM causal"
)
CAUSAL_SUMMARY_SQL = f"""WITH {SCORED_CTE}
SELECT venue, symbol, count(realtime_anomaly_score) AS scored_rows,
       count(*) FILTER (WHERE realtime_anomaly_score > 0.7) AS anomaly_count,
       CASE WHEN count(realtime_anomaly_score) > 0 THEN 100.0 * count(*) FILTER (WHERE realtime_anomaly_score > 0.7) / count(realtime_anomaly_score) END AS anomaly_pct,
       avg(realtime_anomaly_score) AS mean_score, max(realtime_anomaly_score) AS max_score
FROM causal GROUP BY venue, symbol"""
HOURLY_ANOMALY_COUNTS_SQL = f"""WITH {SCORED_CTE},
series AS (SELECT DISTINCT venue, symbol FROM feat),
hours AS (SELECT CAST(h AS INTEGER) AS hour FROM range(24) t(h)),
counts AS (
  SELECT venue, symbol, CAST(hour(epoch_ms(timestamp)) AS INTEGER) AS hour, count(*) AS n
  FROM causal WHERE realtime_anomaly_score > 0.7 GROUP BY ALL
)
SELECT s.venue, s.symbol, h.hour, coalesce(c.n, 0) AS anomaly_count
FROM series s CROSS JOIN hours h LEFT JOIN counts c ON c.venue = s.venue AND c.symbol = s.symbol AND c.hour = h.hour"""

PERCENTILE_SUMMARY_SQL = f"""WITH {FEATURES_CTE}, {PERCENTILE_LONG_CTE},
thr AS (SELECT {KEYS}, feature, quantile_cont(value, 0.95) AS threshold FROM long GROUP BY ALL),
flags AS (
  SELECT l.venue, l.symbol, l.feature, t.threshold, coalesce(NOT isnan(t.threshold) AND l.value > t.threshold, false) AS is_anomaly
  FROM long l JOIN thr t USING (venue, symbol, feature)
)
SELECT venue, symbol, feature, any_value(threshold) AS threshold, count(*) FILTER (WHERE is_anomaly) AS anomaly_count,
       100.0 * count(*) FILTER (WHERE is_anomaly) / count(*) AS anomaly_pct
FROM flags GROUP BY venue, symbol, feature"""

OUTLIER_SUMMARY_SQL = f"""WITH {FEATURES_CTE}, {IQR_CTE}
SELECT venue, symbol, "column", 'iqr' AS method, count(*) FILTER (WHERE is_outlier) AS outlier_count,
       100.0 * count(*) FILTER (WHERE is_outlier) / count(*) AS outlier_pct,
       avg(value) AS column_mean, CASE WHEN isnan(stddev_samp(value)) THEN NULL ELSE stddev_samp(value) END AS column_std,
       max(value) FILTER (WHERE is_outlier) AS max_outlier
FROM iqr GROUP BY venue, symbol, "column\""""

HOURLY_PROFILE_SQL = f"""WITH {FEATURES_CTE}
SELECT venue, symbol, CAST(hour(epoch_ms(timestamp)) AS INTEGER) AS hour,
       round_even(avg(volume), 4) AS volume_mean, round_even(stddev_samp(volume), 4) AS volume_std,
       round_even(avg(price_change_abs), 4) AS price_change_mean, round_even(stddev_samp(price_change_abs), 4) AS price_change_std,
       round_even(avg(hl_spread), 4) AS spread_mean
FROM feat GROUP BY ALL"""

PRICE_VOLUME_CORRELATION_SQL = f"""WITH {FEATURES_CTE}
SELECT venue, symbol,
  CASE WHEN count(*) >= 2 AND count(*) FILTER (WHERE NOT (isfinite(price_change_abs) AND isfinite(volume_change_abs))) = 0
            AND var_samp(price_change_abs) > 0 AND var_samp(volume_change_abs) > 0
       THEN greatest(-1.0, least(1.0, corr(price_change_abs, volume_change_abs))) END AS price_volume_corr
FROM feat GROUP BY venue, symbol"""

CLUSTERS_CTE = f""",
hv AS (
  SELECT f.*, coalesce(NOT isnan(t.threshold) AND f.price_change_abs > t.threshold, false) AS is_high,
         max(f.row_idx) OVER (PARTITION BY f.venue, f.symbol) AS last_idx
  FROM feat f JOIN (SELECT {KEYS}, quantile_cont(price_change_abs, 0.9) AS threshold FROM feat GROUP BY ALL) t USING (venue, symbol)
),
runs AS (
  SELECT *, row_idx - row_number() OVER ({FEATURE_ORDER}) AS grp FROM hv WHERE is_high
),
clusters AS (
  SELECT venue, symbol, min(row_idx) AS start_idx, max(row_idx) AS end_idx,
         arg_min(timestamp, row_idx) AS start_time, arg_max(timestamp, row_idx) AS end_time,
         max(row_idx) - min(row_idx) + 1 AS n_bars, any_value(last_idx) AS last_idx
  FROM runs GROUP BY venue, symbol, grp
  HAVING count(*) >= 3 AND max(row_idx) < any_value(last_idx)
)"""

VOLATILITY_CLUSTERS_SQL = f"WITH {FEATURES_CTE}{CLUSTERS_CTE} SELECT venue, symbol, start_idx, end_idx, start_time, end_time, n_bars FROM clusters"
CLUSTER_COUNT_SQL = f"""WITH {FEATURES_CTE}{CLUSTERS_CTE}
SELECT s.venue, s.symbol, count(c.start_idx) AS cluster_count
FROM (SELECT DISTINCT venue, symbol FROM feat) s LEFT JOIN clusters c USING (venue, symbol) GROUP BY s.venue, s.symbol"""

BAR_QUALITY_AUDIT_SQL = f"""WITH {BARS_CTE},
raw AS (
  SELECT venue, symbol, count(*) AS raw_rows, count(DISTINCT timestamp) AS bars,
         count(*) FILTER (WHERE epoch_us(received_at) > (timestamp + 360000) * 1000) AS late_rows
  FROM candles GROUP BY ALL
),
distinct_rows AS (SELECT DISTINCT * FROM candles),
per_bar AS (SELECT venue, symbol, timestamp, count(*) AS k FROM distinct_rows GROUP BY ALL),
dist AS (SELECT venue, symbol, sum(k) AS distinct_rows, count(*) FILTER (WHERE k > 1) AS revised_bars FROM per_bar GROUP BY ALL),
gaps AS (
  SELECT venue, symbol, (timestamp - lag(timestamp) OVER ({SERIES})) // 60000 - 1 AS gap FROM bars
),
bar_stats AS (
  SELECT venue, symbol,
         count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL) AS null_bars,
         count(*) FILTER (WHERE volume = 0) AS zero_volume_bars, count(*) FILTER (WHERE close = 0) AS zero_close_bars,
         count(*) FILTER (WHERE high < low) AS inverted_bars, min(timestamp) AS first_ts, max(timestamp) AS last_ts
  FROM bars GROUP BY ALL
),
gap_sum AS (SELECT venue, symbol, coalesce(sum(gap), 0) AS gap_minutes FROM gaps GROUP BY ALL)
SELECT r.venue, r.symbol, r.raw_rows, r.bars, r.raw_rows - d.distinct_rows AS repeated_rows, d.revised_bars, r.late_rows,
       b.null_bars, b.zero_volume_bars, b.zero_close_bars, b.inverted_bars, CAST(g.gap_minutes AS BIGINT) AS gap_minutes, b.first_ts, b.last_ts
FROM raw r JOIN dist d USING (venue, symbol) JOIN bar_stats b USING (venue, symbol) JOIN gap_sum g USING (venue, symbol)"""

# The five method totals per series over its feature rows (flags, not bars).
_PLONG_CTE = PERCENTILE_LONG_CTE.replace("long AS (", "plong AS (", 1)
TOTALS_CTE = f"""{SCORED_CTE}, {IQR_CTE}{VOLATILITY_CTE},
{_PLONG_CTE},
pthr AS (SELECT {KEYS}, feature, quantile_cont(value, 0.95) AS threshold FROM plong GROUP BY ALL),
pct_n AS (
  SELECT l.venue, l.symbol, count(*) FILTER (WHERE coalesce(NOT isnan(t.threshold) AND l.value > t.threshold, false)) AS percentile
  FROM plong l JOIN pthr t USING (venue, symbol, feature) GROUP BY l.venue, l.symbol
),
iqr_n AS (SELECT {KEYS}, count(*) FILTER (WHERE is_outlier) AS iqr FROM iqr GROUP BY ALL),
vol_n AS (SELECT {KEYS}, count(*) FILTER (WHERE price_flag AND volume_flag) AS volatility FROM volflags GROUP BY ALL),
comp_n AS (SELECT {KEYS}, count(*) AS feature_rows, count(*) FILTER (WHERE is_anomaly) AS composite FROM composite GROUP BY ALL),
rt_n AS (SELECT {KEYS}, count(*) FILTER (WHERE realtime_anomaly_score > 0.7) AS realtime FROM causal GROUP BY ALL),
totals AS (
  SELECT venue, symbol, c.feature_rows, i.iqr, v.volatility, p.percentile, c.composite, r.realtime
  FROM comp_n c JOIN iqr_n i USING (venue, symbol) JOIN vol_n v USING (venue, symbol)
       JOIN pct_n p USING (venue, symbol) JOIN rt_n r USING (venue, symbol)
),
zeroed AS (
  SELECT venue, symbol, feature_rows,
         {", ".join(f"CASE WHEN feature_rows <= 30 THEN 0 ELSE {m} END AS {m}" for m in ("iqr", "volatility", "percentile", "composite", "realtime"))}
  FROM totals
)"""

_METHOD_UNPIVOT = " UNION ALL ".join(
    f"SELECT venue, symbol, '{m}' AS method, CAST({m} AS BIGINT) AS anomaly_count FROM {{src}}"
    for m in ("iqr", "volatility", "percentile", "composite", "realtime")
)
METHOD_COUNTS_SQL = f"WITH {TOTALS_CTE} " + _METHOD_UNPIVOT.format(src="totals")
METHOD_RANKING_SQL = f"""WITH {TOTALS_CTE}, long_counts AS ({_METHOD_UNPIVOT.format(src="zeroed")})
SELECT method, CAST(row_number() OVER (PARTITION BY method ORDER BY anomaly_count DESC, symbol, venue) AS INTEGER) AS rank,
       venue, symbol, anomaly_count
FROM long_counts"""
OVERALL_RANKING_SQL = f"""WITH {TOTALS_CTE}
SELECT CAST(row_number() OVER (ORDER BY iqr + volatility + percentile + composite + realtime DESC, symbol, venue) AS INTEGER) AS rank,
       venue, symbol, CAST(iqr + volatility + percentile + composite + realtime AS BIGINT) AS total,
       CAST(iqr AS BIGINT) AS iqr, CAST(volatility AS BIGINT) AS volatility, CAST(percentile AS BIGINT) AS percentile,
       CAST(composite AS BIGINT) AS composite, CAST(realtime AS BIGINT) AS realtime
FROM zeroed"""
ANOMALY_RANKING_RUN_SQL = f"""WITH {TOTALS_CTE},
every_series AS (SELECT DISTINCT venue, symbol FROM candles),
run AS (
  SELECT s.venue, s.symbol, CASE WHEN coalesce(z.feature_rows, 0) <= 30 THEN 'too_short' ELSE 'ok' END AS status,
         {", ".join(f"CAST(coalesce(z.{m}, 0) AS BIGINT) AS {m}_count" for m in ("iqr", "volatility", "percentile", "composite", "realtime"))}
  FROM every_series s LEFT JOIN zeroed z USING (venue, symbol)
)
SELECT CAST(row_number() OVER (ORDER BY iqr_count + volatility_count + percentile_count + composite_count + realtime_count DESC, symbol, venue) AS INTEGER) AS rank,
       venue, symbol, status, iqr_count + volatility_count + percentile_count + composite_count + realtime_count AS total,
       iqr_count, volatility_count, percentile_count, composite_count, realtime_count
FROM run"""

_LABEL = "strftime(epoch_ms({0}), '%Y-%m-%d %H:%M:%S')"
_TIME = "strftime(epoch_ms({0}), '%H:%M:%S')"
RECENT_OUTLIERS_SQL = f"""WITH {FEATURES_CTE}, {IQR_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY venue, symbol, "column" ORDER BY timestamp DESC) AS rk FROM iqr WHERE is_outlier)
SELECT venue, symbol, "column", CAST(rk AS INTEGER) AS rank, timestamp, {_LABEL.format("timestamp")} AS datetime_label, value
FROM ranked WHERE rk <= 5"""
RECENT_PERCENTILE_ANOMALIES_SQL = f"""WITH {FEATURES_CTE}, {PERCENTILE_LONG_CTE},
thr AS (SELECT {KEYS}, feature, quantile_cont(value, 0.95) AS threshold FROM long GROUP BY ALL),
flags AS (
  SELECT l.*, row_number() OVER (PARTITION BY l.venue, l.symbol, l.feature ORDER BY l.timestamp DESC) AS rk
  FROM long l JOIN thr t USING (venue, symbol, feature)
  WHERE coalesce(NOT isnan(t.threshold) AND l.value > t.threshold, false)
)
SELECT venue, symbol, feature, CAST(rk AS INTEGER) AS rank, timestamp, {_LABEL.format("timestamp")} AS datetime_label
FROM flags WHERE rk <= 3"""
TOP_COMPOSITE_SCORES_SQL = f"""WITH {SCORED_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY venue, symbol ORDER BY anomaly_score DESC, timestamp) AS rk FROM scored)
SELECT venue, symbol, CAST(rk AS INTEGER) AS rank, timestamp, {_LABEL.format("timestamp")} AS datetime_label,
       anomaly_score, price_change_abs, volume_change_abs
FROM ranked WHERE rk <= 5"""
RECENT_CAUSAL_ANOMALIES_SQL = f"""WITH {SCORED_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY venue, symbol ORDER BY timestamp DESC) AS rk FROM causal WHERE realtime_anomaly_score > 0.7
)
SELECT venue, symbol, CAST(rk AS INTEGER) AS rank, timestamp, {_LABEL.format("timestamp")} AS datetime_label, realtime_anomaly_score
FROM ranked WHERE rk <= 5"""
RECENT_CLUSTERS_SQL = f"""WITH {FEATURES_CTE}{CLUSTERS_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY venue, symbol ORDER BY start_idx DESC) AS rk FROM clusters)
SELECT venue, symbol, CAST(rk AS INTEGER) AS rank, start_idx, end_idx, {_TIME.format("start_time")} AS start_label,
       {_TIME.format("end_time")} AS end_label, n_bars
FROM ranked WHERE rk <= 3"""
SERIES_WITH_THRESHOLDS_SQL = f"""WITH {SCORED_CTE}
SELECT venue, symbol, timestamp, 'price_change_abs' AS metric, price_change_abs AS value,
       quantile_cont(price_change_abs, 0.95) OVER (PARTITION BY venue, symbol) AS threshold FROM scored
UNION ALL
SELECT venue, symbol, timestamp, 'volume', volume, quantile_cont(volume, 0.95) OVER (PARTITION BY venue, symbol) FROM scored
UNION ALL
SELECT venue, symbol, timestamp, 'anomaly_score', anomaly_score, 0.7 FROM scored"""
SCORE_HISTOGRAM_SQL = f"""WITH {SCORED_CTE},
fin AS (SELECT venue, symbol, anomaly_score AS x FROM scored WHERE isfinite(anomaly_score)),
rng AS (
  SELECT venue, symbol,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM fin GROUP BY ALL
),
binned AS (
  SELECT f.venue, f.symbol, CAST(least(30, floor((f.x - r.lo) / ((r.hi - r.lo) / 30)) + 1) AS INTEGER) AS bin
  FROM fin f JOIN rng r USING (venue, symbol)
),
counts AS (SELECT venue, symbol, bin, count(*) AS n FROM binned GROUP BY ALL)
SELECT r.venue, r.symbol, CAST(b.b AS INTEGER) AS bin, r.lo + (b.b - 1) * (r.hi - r.lo) / 30 AS lower, r.lo + b.b * (r.hi - r.lo) / 30 AS upper,
       coalesce(c.n, 0) AS n
FROM rng r CROSS JOIN range(1, 31) b(b) LEFT JOIN counts c ON c.venue = r.venue AND c.symbol = r.symbol AND c.bin = b.b"""
TRADING_PATTERN_REPORT_SQL = f"""WITH {FEATURES_CTE}{CLUSTERS_CTE},
prof AS (
  SELECT venue, symbol, count(*) AS feature_rows,
    CASE WHEN count(*) >= 2 AND count(*) FILTER (WHERE NOT (isfinite(price_change_abs) AND isfinite(volume_change_abs))) = 0
              AND var_samp(price_change_abs) > 0 AND var_samp(volume_change_abs) > 0
         THEN greatest(-1.0, least(1.0, corr(price_change_abs, volume_change_abs))) END AS price_volume_corr,
    quantile_cont(price_change_abs, 0.9) AS high_vol_threshold
  FROM feat GROUP BY venue, symbol
),
cc AS (SELECT venue, symbol, count(*) AS cluster_count FROM clusters GROUP BY ALL)
SELECT p.venue, p.symbol, p.feature_rows, p.price_volume_corr, p.high_vol_threshold, coalesce(cc.cluster_count, 0) AS cluster_count
FROM prof p LEFT JOIN cc USING (venue, symbol)"""
LOCAL_DATETIME_SQL = (
    "SELECT venue, symbol, timestamp, "
    "CAST(timezone('Asia/Seoul', make_timestamp(timestamp * 1000)::TIMESTAMPTZ) AS TIMESTAMP) AS datetime_kst FROM candles"
)

VENUE_LOCAL_DATETIME_SQL = (
    f"WITH {BARS_CTE} SELECT b.venue, b.symbol, b.timestamp, v.zone, "
    "CAST(timezone(v.zone, make_timestamp(b.timestamp * 1000)::TIMESTAMPTZ) AS TIMESTAMP) AS local_datetime "
    "FROM bars b LEFT JOIN venues v ON v.venue = b.venue"
)

VENUE_HOURLY_PROFILE_SQL = f"""WITH {FEATURES_CTE},
local AS (
  SELECT f.*, v.zone, CAST(hour(timezone(v.zone, make_timestamp(f.timestamp * 1000)::TIMESTAMPTZ)) AS INTEGER) AS local_hour
  FROM feat f LEFT JOIN venues v ON v.venue = f.venue
)
SELECT venue, symbol, zone, local_hour,
       round_even(avg(volume), 4) AS volume_mean, round_even(stddev_samp(volume), 4) AS volume_std,
       round_even(avg(price_change_abs), 4) AS price_change_mean, round_even(stddev_samp(price_change_abs), 4) AS price_change_std,
       round_even(avg(hl_spread), 4) AS spread_mean
FROM local GROUP BY ALL"""
GAP_REPORT_SQL = f"""WITH {BARS_CTE},
steps AS (SELECT venue, symbol, timestamp, lag(timestamp) OVER ({SERIES}) AS prev FROM bars)
SELECT venue, symbol, prev + 60000 AS gap_start, timestamp - 60000 AS gap_end, (timestamp - prev) // 60000 - 1 AS missing_minutes
FROM steps WHERE (timestamp - prev) // 60000 - 1 > 0"""

VENUE_METHOD_COUNTS_SQL = f"""WITH {TOTALS_CTE},
per_venue AS (
  SELECT venue, count(*) AS series, sum(feature_rows) AS feature_rows,
         {", ".join(f"sum({m}) AS {m}" for m in ("iqr", "volatility", "percentile", "composite", "realtime"))}
  FROM totals GROUP BY venue
)
""" + " UNION ALL ".join(
    f"SELECT venue, '{m}' AS method, CAST(series AS BIGINT) AS series, CAST(feature_rows AS BIGINT) AS feature_rows, "
    f"CAST({m} AS BIGINT) AS anomaly_count FROM per_venue"
    for m in ("iqr", "volatility", "percentile", "composite", "realtime")
)

# Queries whose result the statements above describe, by query name.
BAR_TABLE_VERSIONS_SQL = """WITH received AS (
  SELECT DISTINCT venue, symbol, timestamp, CAST(date_trunc('month', received_at) AS DATE) AS month FROM candles
),
numbered AS (
  SELECT month, min(month) OVER (PARTITION BY venue, symbol, timestamp) AS first_month FROM received
),
months AS (
  SELECT month, count(*) FILTER (month = first_month) AS new_bars, count(*) FILTER (month > first_month) AS revised_bars
  FROM numbered GROUP BY month
)
SELECT CAST(row_number() OVER (ORDER BY month) AS INTEGER) AS version, month,
       CAST(sum(new_bars) OVER (ORDER BY month) AS BIGINT) AS n_bars, new_bars, revised_bars,
       row_number() OVER (ORDER BY month DESC) <= 3 AS readable
FROM months"""

EXPORT_TRADE_CHECK_SQL = r"""WITH lines AS (
  SELECT DISTINCT path, line_no,
         list_transform(string_split(regexp_replace(line, '\r$', ''), ','), lambda f: regexp_replace(f, '^"(.*)"$', '\1')) AS fields
  FROM csv_lines
),
heads AS (
  SELECT f.path, f.venue, f.symbol, list_position(fields, 'timestamp') AS ts, list_position(fields, 'trades') AS tr
  FROM candle_files f JOIN lines l ON l.path = f.path AND line_no = 1
  WHERE list_contains(fields, 'timestamp') AND list_contains(fields, 'trades')
),
numbers AS (
  SELECT path, line_no, CASE WHEN regexp_full_match(fields[tr], '[0-9]+') THEN TRY_CAST(fields[tr] AS BIGINT) END AS trades,
         CASE WHEN regexp_full_match(fields[ts], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trunc(TRY_CAST(fields[ts] AS DOUBLE)) AS BIGINT) END AS timestamp
  FROM lines JOIN heads USING (path) WHERE line_no > 1
),
exported AS (
  SELECT path, timestamp, trades, TRUE AS found FROM numbers WHERE timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY path, timestamp ORDER BY line_no) = 1
),
delivered AS (
  SELECT h.path, t.timestamp, t.trades, TRUE AS found FROM heads h JOIN trade_counts t USING (venue, symbol)
  QUALIFY row_number() OVER (PARTITION BY h.path, t.timestamp ORDER BY received_at DESC) = 1
),
sides AS (
  SELECT path, timestamp, e.trades AS file_trades, d.trades AS delivered_trades,
         CASE WHEN d.found IS NULL THEN 'not_delivered' WHEN e.found IS NULL THEN 'not_exported'
              WHEN e.trades IS DISTINCT FROM d.trades THEN 'differs' END AS problem
  FROM exported e FULL JOIN delivered d USING (path, timestamp)
)
SELECT path, venue, symbol, timestamp, file_trades, delivered_trades, problem
FROM sides JOIN heads USING (path) WHERE problem IS NOT NULL"""

_STATEMENTS = {
    "hl_spread": HL_SPREAD_SQL,
    "turnover": TURNOVER_SQL,
    "price_change": PRICE_CHANGE_SQL,
    "volume_change": VOLUME_CHANGE_SQL,
    "turnover_change": TURNOVER_CHANGE_SQL,
    "abs_changes": ABS_CHANGES_SQL,
    "hour_of_day": HOUR_OF_DAY_SQL,
    "time_labels": TIME_LABELS_SQL,
    "complete_rows": COMPLETE_ROWS_SQL,
    "ohlcv_projection": OHLCV_PROJECTION_SQL,
    "utc_datetime": UTC_DATETIME_SQL,
    "candle_upsert": CANDLE_UPSERT_SQL,
    "csv_candle_sink": CSV_CANDLE_SINK_SQL,
    "prepared_features": PREPARED_FEATURES_SQL,
    "row_index": ROW_INDEX_SQL,
    "rolling_price_volatility": ROLLING_PRICE_VOLATILITY_SQL,
    "rolling_volume_mean": ROLLING_VOLUME_MEAN_SQL,
    "rolling_volume_std": ROLLING_VOLUME_STD_SQL,
    "zscore_outliers": ZSCORE_OUTLIERS_SQL,
    "iqr_outliers": IQR_OUTLIERS_SQL,
    "flagged_rows": FLAGGED_ROWS_SQL,
    "percentile_anomalies": PERCENTILE_ANOMALIES_SQL,
    "high_volatility_bars": HIGH_VOLATILITY_BARS_SQL,
    "price_volatility_anomalies": PRICE_VOLATILITY_ANOMALIES_SQL,
    "volume_volatility_anomalies": VOLUME_VOLATILITY_ANOMALIES_SQL,
    "joint_volatility_anomalies": JOINT_VOLATILITY_ANOMALIES_SQL,
    "volatility_summary": VOLATILITY_SUMMARY_SQL,
    "rolling_minmax_scale": ROLLING_MINMAX_SCALE_SQL,
    "composite_score": COMPOSITE_SCORE_SQL,
    "composite_anomalies": COMPOSITE_ANOMALIES_SQL,
    "composite_summary": COMPOSITE_SUMMARY_SQL,
    "trailing_baseline": TRAILING_BASELINE_SQL,
    "causal_score": CAUSAL_SCORE_SQL,
    "causal_anomalies": CAUSAL_ANOMALIES_SQL,
    "causal_summary": CAUSAL_SUMMARY_SQL,
    "hourly_anomaly_counts": HOURLY_ANOMALY_COUNTS_SQL,
    "percentile_summary": PERCENTILE_SUMMARY_SQL,
    "outlier_summary": OUTLIER_SUMMARY_SQL,
    "hourly_profile": HOURLY_PROFILE_SQL,
    "price_volume_correlation": PRICE_VOLUME_CORRELATION_SQL,
    "volatility_clusters": VOLATILITY_CLUSTERS_SQL,
    "cluster_count": CLUSTER_COUNT_SQL,
    "bar_quality_audit": BAR_QUALITY_AUDIT_SQL,
    "bar_table_versions": BAR_TABLE_VERSIONS_SQL,
    "export_trade_check": EXPORT_TRADE_CHECK_SQL,
    "method_counts": METHOD_COUNTS_SQL,
    "long_series_counts": METHOD_COUNTS_SQL,
    "method_ranking": METHOD_RANKING_SQL,
    "overall_ranking": OVERALL_RANKING_SQL,
    "anomaly_ranking_run": ANOMALY_RANKING_RUN_SQL,
    "recent_outliers": RECENT_OUTLIERS_SQL,
    "recent_percentile_anomalies": RECENT_PERCENTILE_ANOMALIES_SQL,
    "top_composite_scores": TOP_COMPOSITE_SCORES_SQL,
    "recent_causal_anomalies": RECENT_CAUSAL_ANOMALIES_SQL,
    "recent_clusters": RECENT_CLUSTERS_SQL,
    "series_with_thresholds": SERIES_WITH_THRESHOLDS_SQL,
    "score_histogram": SCORE_HISTOGRAM_SQL,
    "trading_pattern_report": TRADING_PATTERN_REPORT_SQL,
    "local_datetime": LOCAL_DATETIME_SQL,
    "venue_local_datetime": VENUE_LOCAL_DATETIME_SQL,
    "venue_hourly_profile": VENUE_HOURLY_PROFILE_SQL,
    "gap_report": GAP_REPORT_SQL,
    "venue_method_counts": VENUE_METHOD_COUNTS_SQL,
}


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB statement."""
    return dict(_STATEMENTS)
