"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewatch.llm.storage import stored


def _signature(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, from links (a, b) of long ids.

    Returns (node, root) for every node that has a link to another one, the root itself included.
    Alternates large-star and small-star steps: each node's neighbours are linked to the smallest of them, first
    the larger ones, then the smaller ones, until only stars are left.  The number of steps grows with the
    logarithm of the longest path.  Each step is written out, so a lost executor never repeats earlier steps.
    """
    current = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    current = stored(current, "components")
    before = _signature(current)
    while before[0]:
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("low"))
        large = (
            both.join(low, "u").where("v > u")
            .select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct()
        )
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        current = stored(small.union(low.select("u", F.col("low").alias("v"))).distinct(), "components")
        after = _signature(current)
        if after == before:
            break
        before = after
    stars = current.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return stars.union(stars.select(F.col("root").alias("node"), "root").distinct())
