"""Access to the parquet tables of a data folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "candles")


def clustered_for_write(df: DataFrame, partition_col: str, order_cols: Sequence[str] = ()) -> DataFrame:
    """Range-partition ``df`` on ``(partition_col, *order_cols)`` and sort each task's rows that way.

    Written with ``partitionBy(partition_col)``, each task then covers a contiguous
    run of folders (one file per folder it touches, not one per folder and task),
    and a folder holding a large share of the rows is split across several tasks
    by ``order_cols`` instead of landing in one.
    """
    cols = [F.col(partition_col), *[F.col(c) for c in order_cols]]
    return df.repartitionByRange(*cols).sortWithinPartitions(*cols)
