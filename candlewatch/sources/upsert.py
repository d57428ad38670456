"""Merging deliveries into a current-bar table.

The merged table holds one row per ``(venue, symbol, timestamp)``: the delivery
with the greatest ``received_at``.  Merging is a partial/final hash aggregate
over the union of the table and the new deliveries, so it is independent of
input order and of how deliveries are split into batches, and merging a table
with itself changes nothing.

:func:`merge_into` keeps one table partitioned by bar date and rewrites only the
dates a batch touches, which is what a large table needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewatch.functions.timefmt import utc_wall_clock
from candlewatch.schema import BAR_VALUES, SERIES_KEYS
from candlewatch.sources.bars import latest_deliveries

MERGED_COLUMNS = (*SERIES_KEYS, "timestamp", *BAR_VALUES, "received_at")
_DAY_MS = 86_400_000


def merge_deliveries(current: DataFrame | None, deliveries: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The merged table of ``current`` (may be None) and ``deliveries``."""
    cols = [*keys, "timestamp", *BAR_VALUES, "received_at"]
    both = deliveries.select(*cols) if current is None else current.select(*cols).unionByName(deliveries.select(*cols))
    return latest_deliveries(both, keys).select(*cols)


def merge_with_changes(current: DataFrame | None, deliveries: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The merged table with the column ``change``: ``new`` or ``revised`` against ``current``, null for unchanged bars.

    Bars of days without a delivery are passed on as they are; only the others are shuffled and merged.
    """
    cols = [*keys, "timestamp", *BAR_VALUES, "received_at"]
    both = deliveries.select(*cols, F.lit(None).cast("timestamp").alias("_held"))
    if current is not None:
        day = F.floor(F.col("timestamp") / F.lit(_DAY_MS))
        days = [row[0] for row in deliveries.select(day).distinct().collect()]  # bounded by the calendar
        is_touched = F.coalesce(day.isin([d for d in days if d is not None]), F.lit(True))
        both = both.unionByName(current.filter(is_touched).select(*cols, F.col("received_at").alias("_held")))
    merged = latest_deliveries(both, keys, also=[F.max("_held").alias("_held")])
    change = F.when(F.col("_held").isNull(), "new").when(F.col("received_at") > F.col("_held"), "revised")
    merged = merged.select(*cols, change.alias("change"))
    if current is None:
        return merged
    return merged.unionByName(current.filter(~is_touched).select(*cols, F.lit(None).cast("string").alias("change")))


# --- a current-bar table updated in place, one bar date at a time ------------------------------

# Partition column of the current-bar table: the UTC date of the bar.
DATE_COLUMN = "bar_date"

TABLE_SCHEMA = T.StructType(
    [
        T.StructField("venue", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        *[T.StructField(v, T.DoubleType()) for v in BAR_VALUES],
        T.StructField("received_at", T.TimestampType()),
        T.StructField(DATE_COLUMN, T.DateType()),
    ]
)


def with_bar_date(df: DataFrame) -> DataFrame:
    """Add the UTC date of each bar's ``timestamp``."""
    return df.withColumn(DATE_COLUMN, F.to_date(utc_wall_clock(F.col("timestamp"))))


def read_bar_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current-bar table at ``table_dir`` (partition column included)."""
    return spark.read.schema(TABLE_SCHEMA).parquet(table_dir)


def bar_table_exists(spark: SparkSession, table_dir: str) -> bool:
    """Whether there is anything at ``table_dir``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_dir)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def merge_into(spark: SparkSession, table_dir: str, deliveries: DataFrame, staging_dir: str, exists: bool) -> None:
    """Merge ``deliveries`` into the bar table at ``table_dir``, rewriting only the bar dates they touch.

    The table is partitioned by ``bar_date``.  Its rows are read only for the dates
    present in ``deliveries``, merged with the deliveries by the
    latest-``received_at`` rule, written to ``staging_dir`` (a new folder) and then
    written over the table with dynamic partition overwrite, which replaces those
    dates and leaves every other date untouched.  With ``exists`` false the table
    is created from the deliveries directly.  The cost of a merge therefore
    follows the dates a batch touches, not the size of the table.  Re-running a
    merge with the same deliveries gives the same table.
    """
    cols = [*SERIES_KEYS, "timestamp", *BAR_VALUES, "received_at"]
    batch = with_bar_date(deliveries.select(*cols))
    if exists:
        # The calendar bounds the number of dates, and literal dates always prune the scan.
        dates = [row[0] for row in batch.select(DATE_COLUMN).distinct().collect()]
        current = read_bar_table(spark, table_dir).filter(F.col(DATE_COLUMN).isin(dates))
        both = current.select(*cols, DATE_COLUMN).unionByName(batch)
    else:
        both = batch
    merged = with_bar_date(latest_deliveries(both.drop(DATE_COLUMN)).select(*cols))
    ordered = merged.repartitionByRange(F.col(DATE_COLUMN), *[F.col(k) for k in SERIES_KEYS], F.col("timestamp"))
    ordered = ordered.sortWithinPartitions(DATE_COLUMN, *SERIES_KEYS, "timestamp")
    if not exists:
        # Nothing is read from the table yet, so the merge can be written to it directly.
        ordered.write.mode("errorifexists").partitionBy(DATE_COLUMN).parquet(table_dir)
        return
    ordered.write.mode("errorifexists").partitionBy(DATE_COLUMN).parquet(staging_dir)
    staged = read_bar_table(spark, staging_dir)
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DATE_COLUMN)
        .parquet(table_dir)
    )
