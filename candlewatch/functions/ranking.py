"""Ordinal ranks and top-k selection without funnelling a whole table into one task.

``row_number()`` over a window without ``partitionBy`` moves every row to a
single task.  :func:`rank_rows` instead range-partitions the rows on the sort
order, numbers each partition locally, and adds the row counts of the earlier
partitions: the only data brought together is one count per partition and group.

The rows are checkpointed with their partition and their position in it, and both
the counts and the ranks come from that one copy.  Each range partitioning samples
its own bounds, so counts taken from a second one would belong to other partitions.
The input is checkpointed too, as sampling and partitioning both read it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewatch.session import checkpoint_dir

# Rows a ranking task numbers when the partition count is left to rank_rows.
ROWS_PER_TASK = 1_000_000

# monotonically_increasing_id() puts the partition id in the upper 31 bits and the
# row position within the partition in the lower 33 bits.
_POSITION_BITS = (1 << 33) - 1


def rank_rows(
    df: DataFrame,
    order: Sequence[Column],
    group_cols: Sequence[str] = (),
    rank_col: str = "rank",
    num_partitions: int | None = None,
    materialize: bool = True,
) -> DataFrame:
    """Add ``rank_col`` = 1, 2, 3 ... in ``order`` within each group of ``group_cols``.

    ``order`` must make rows unique (end it with the table's key) so that ranks are
    repeatable.  Groups are expected to be few (such as the five anomaly methods);
    the per-partition offsets table has at most ``partitions + groups`` rows and is
    broadcast.  With ``materialize`` (the default) ``df`` is checkpointed first;
    pass ``False`` when it is already a stored table.  Without ``num_partitions``
    the rows are cut into pieces of about ``ROWS_PER_TASK`` rows, counted on the
    stored input.
    """
    spark = df.sparkSession
    if materialize:
        checkpoint_dir(spark)
        df = df.checkpoint(eager=True)
    n = num_partitions or max(1, -(-df.count() // ROWS_PER_TASK))
    group_cols = list(group_cols)
    sort_cols = [F.col(g).asc() for g in group_cols] + list(order)
    tagged = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_BITS)))
    )
    checkpoint_dir(spark)
    tagged = tagged.checkpoint(eager=True)
    part_key = ["_part", *group_cols]
    counts = tagged.groupBy(*part_key).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first_pos")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *part_key,
        "_first_pos",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
    )
    ranked = tagged.join(F.broadcast(offsets), part_key)
    return ranked.withColumn(
        rank_col, (F.col("_offset") + F.col("_pos") - F.col("_first_pos") + 1).cast("int")
    ).drop("_part", "_pos", "_first_pos", "_offset")


def top_k(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_col``.

    Planned as ``WindowGroupLimit``: each task keeps only ``k`` rows per group before
    the exchange, so a hot group sends at most ``k`` rows per task across the network.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
