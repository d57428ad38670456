"""Helpers shared by the corpus operators: intermediate tables, Arrow batches and bounded collection."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlewatch.session import new_run_dir

#: Rows in one Arrow batch.  Texts may be long, so batches are kept far below Spark's default of 10,000 rows.
BATCH_ROWS = 1000


def text_batches(spark: SparkSession) -> SparkSession:
    """Keep Arrow batches small enough for tables of long texts, and return the session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, never a recomputation.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(taken: list[str], wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``taken`` has that name (in any case)."""
    lower = {name.lower() for name in taken}
    while wanted.lower() in lower:
        wanted += "_"
    return wanted


def neutral_names(df: DataFrame, *kept: str) -> DataFrame:
    """``df`` with its columns renamed by position, but for ``kept``, so that no added column can clash with them."""
    return df.toDF(*[name if name in kept else f"column_{i}" for i, name in enumerate(df.columns)])


def add_columns(
    df: DataFrame,
    source: str,
    added: StructType,
    make: Callable[[list[bytes | None]], list[pa.Array]],
) -> DataFrame:
    """Append the columns ``added``, computed from the texts in ``source`` batch by batch.

    ``make`` gets the UTF-8 bytes of each text (or None) and returns one array for each added column.
    A column of ``df`` that already has such a name is replaced.
    """
    names = {field.name.lower() for field in added}
    kept = [name for name in df.columns if name.lower() not in names]
    schema = StructType([df.schema[name] for name in kept] + list(added))
    inputs = df.select(*[f"`{name}`" for name in df.columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(source).cast(pa.binary()).to_pylist()
            columns = [batch.column(name) for name in kept] + make(texts)
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, *added.names])

    return inputs.mapInArrow(run, schema)
