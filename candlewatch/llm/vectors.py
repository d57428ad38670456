"""Integer vectors, and centres that move to the mean of their members."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest magnitude of an integer component.  Beyond it squared distances would not fit into 64 bits.
LARGEST = 1 << 26


def integer_vectors(table: DataFrame, scale: int, *kept: str) -> DataFrame:
    """Rows (vec_id, ``kept``, vector) with each component x of ``embedding`` as the integer floor(scale * x).

    Rows whose vector is null or holds a null, a non-finite component or one beyond ``LARGEST`` are left out.
    """
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * scale)
    rows = table.select("vec_id", *kept, scaled.alias("vector")).where("vector is not null")
    usable = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LARGEST), F.lit(False)))
    return rows.where(usable).withColumn("vector", F.transform("vector", lambda x: F.floor(x)))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A list column whose values all have ``size`` elements, as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def large_batches(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``rows`` rows, the last one excepted."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= rows:
            yield pa.concat_batches(held)
            held, size = [], 0
    if size:
        yield pa.concat_batches(held)


MEMBER_SUMS = "centre int, n long, totals array<long>"


def member_sums(n: np.ndarray, totals: np.ndarray) -> pa.RecordBatch:
    """What one task adds to each centre: its number of members and their sum, as rows of ``MEMBER_SUMS``."""
    used = np.flatnonzero(n)
    columns = [pa.array(used, pa.int32()), pa.array(n[used], pa.int64()), pa.array(list(totals[used]), pa.list_(pa.int64()))]
    return pa.RecordBatch.from_arrays(columns, names=["centre", "n", "totals"])


def moved_centres(centres: np.ndarray, sums: DataFrame) -> np.ndarray:
    """Each centre moved to the componentwise floor of its members' mean; a centre without members stays.

    ``sums`` has the columns of ``MEMBER_SUMS``.  Only one row for each component of each centre reaches the driver.
    """
    places = sums.select("centre", "n", F.posexplode("totals").alias("place", "total"))
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("total", "n")]
    moved = centres.copy()
    for centre, place, total, n in places.groupBy("centre", "place").agg(*exact).collect():
        moved[centre, place] = int(total) // int(n)
    return moved
