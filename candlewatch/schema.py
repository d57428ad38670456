"""Column names and schemas shared by the sources, operators and jobs."""

from pyspark.sql import types as T

# A series is one (venue, symbol) pair.
SERIES_KEYS = ("venue", "symbol")

# The five candle values of a bar.
BAR_VALUES = ("open", "high", "low", "close", "volume")

# Columns of the delivered candle table.
CANDLE_COLUMNS = ("venue", "symbol", "timestamp", *BAR_VALUES, "received_at")

# Rolling windows of the feature table, counted in bars.
ROLLING_WINDOWS = (5, 15, 30)

# Columns of the prepared feature table, in order (keys first).
FEATURE_VALUE_COLUMNS = (
    "timestamp",
    *BAR_VALUES,
    "datetime",
    "price_change",
    "price_change_abs",
    "hl_spread",
    "volume_change",
    "volume_change_abs",
    "turnover",
    "turnover_change",
    *[f"price_volatility_{n}m" for n in ROLLING_WINDOWS],
    *[f"volume_ma_{n}m" for n in ROLLING_WINDOWS],
    *[f"volume_std_{n}m" for n in ROLLING_WINDOWS],
)

CANDLE_SCHEMA = T.StructType(
    [
        T.StructField("venue", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Names of the five anomaly methods that feed the rankings, in report order.
METHODS = ("iqr", "volatility", "percentile", "composite", "realtime")


def require_columns(df, columns, what="input"):
    """Raise ``ValueError`` naming every column of ``columns`` missing from ``df``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
