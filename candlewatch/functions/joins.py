"""Joins to small reference tables.

A reference table is broadcast only after its row count has been checked against
a bound; beyond the bound the join is left to the planner (a shuffle join, which
adaptive execution may still turn into a broadcast once it has measured both
sides).  The count is an action on the reference table alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows a reference table may have to be broadcast without measuring it further.
BROADCAST_MAX_ROWS = 100_000


def join_reference(facts: DataFrame, reference: DataFrame, on: Sequence[str], how: str = "left", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``facts`` joined to ``reference`` on ``on``; ``reference`` is broadcast when it has at most ``max_rows`` rows."""
    small = reference.limit(max_rows + 1).count() <= max_rows
    return facts.join(F.broadcast(reference) if small else reference, list(on), how)
