"""CSV datasets of bars: written with a header, one folder per symbol, read back by header.

Doubles are written with Java's shortest round-trip text and nulls as empty
fields, so a dataset reads back to the same values.  Text keeps its white space,
and an empty symbol, whose folder bears no name, comes back as empty text.  The reader declares its
schema and binds columns by header name (``enforceSchema`` off), so a file
whose header does not match raises instead of silently shifting columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewatch.functions.timefmt import DEFAULT_LOCAL_ZONE, LOCAL_DATETIME_COLUMN, local_datetime
from candlewatch.schema import BAR_VALUES
from candlewatch.sources.tables import clustered_for_write

NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"

# Applied by both sides, so that text reads back as it was.
_TEXT_OPTIONS = {
    "header": True,
    "timestampNTZFormat": NTZ_FORMAT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "escape": '"',
}

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_TYPES = {
    "venue": T.StringType(),
    "symbol": T.StringType(),
    "timestamp": T.LongType(),
    LOCAL_DATETIME_COLUMN: T.TimestampNTZType(),
    **{v: T.DoubleType() for v in BAR_VALUES},
}


def write_bars_csv(bars: DataFrame, out_dir: str, partition_col: str = "symbol") -> None:
    """Write ``bars`` as CSV with a header and no index column, one folder per ``partition_col``, replacing ``out_dir``."""
    (
        clustered_for_write(bars, partition_col, [c for c in ("venue", "timestamp") if c in bars.columns])
        .write.mode("overwrite")
        .partitionBy(partition_col)
        .options(**_TEXT_OPTIONS)
        .csv(out_dir)
    )


def read_bars_csv(spark: SparkSession, out_dir: str, columns: list[str], partition_col: str = "symbol") -> DataFrame:
    """Read a dataset written by :func:`write_bars_csv` back with ``columns`` in that order."""
    file_cols = [c for c in columns if c != partition_col]
    schema = T.StructType([T.StructField(c, _TYPES[c]) for c in file_cols] + [T.StructField(partition_col, _TYPES[partition_col])])
    # A missing field stands for null and a quoted empty one for empty text.  The reader tells them apart only if its
    # own mark for null is not empty.
    reader = spark.read.schema(schema).options(**_TEXT_OPTIONS, enforceSchema=False, nullValue="\0null")
    # By default Spark lists every folder in a task of its own, which takes longer than reading the few bars in it.
    listing_tasks = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, 4 * spark.sparkContext.defaultParallelism)
    try:
        df = reader.csv(out_dir)
    finally:
        spark.conf.set(_LISTING_TASKS, listing_tasks)
    return df.withColumn(partition_col, F.coalesce(partition_col, F.lit(""))).select(*columns)


def local_datetime_backfill(df: DataFrame, zone: str = DEFAULT_LOCAL_ZONE) -> DataFrame:
    """Insert the local wall-clock column right after ``timestamp`` unless it is already there."""
    if LOCAL_DATETIME_COLUMN in df.columns:
        return df
    cols = []
    for c in df.columns:
        cols.append(F.col(c))
        if c == "timestamp":
            cols.append(local_datetime(F.col("timestamp"), zone).alias(LOCAL_DATETIME_COLUMN))
    if "timestamp" not in df.columns:
        raise ValueError("input lacks the timestamp column")
    return df.select(*cols)
