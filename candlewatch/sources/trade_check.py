"""Trade counts in CSV exports checked against those that the collector delivered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewatch.schema import SERIES_KEYS
from candlewatch.sources.csv_lines import parse_millis, split_lines


def exported_counts(lines: DataFrame, heads: DataFrame) -> DataFrame:
    """``path, timestamp, trades`` of the exports; the first line of a timestamp wins.

    A count that is not all digits is null, and lines whose timestamp is not a number are left out.
    """
    field = lambda name: F.get("fields", F.col(f"_{name}") - 1)
    trades = F.when(field("trades").rlike("^[0-9]+$"), field("trades").try_cast("long"))
    rows = lines.filter("line_no > 1").join(heads, "path")
    rows = rows.select("path", "line_no", parse_millis(field("timestamp")).alias("timestamp"), trades.alias("trades"))
    return rows.filter("timestamp is not null").groupBy("path", "timestamp").agg(F.min_by("trades", "line_no").alias("trades"))


def delivered_counts(trade_counts: DataFrame) -> DataFrame:
    """The latest receipt of every series' count per minute."""
    return trade_counts.groupBy(*SERIES_KEYS, "timestamp").agg(F.max_by("trades", "received_at").alias("trades"))


def trade_count_problems(files: DataFrame, csv_lines: DataFrame, trade_counts: DataFrame) -> DataFrame:
    """Every minute at which an export and the delivered counts of its series disagree.

    ``files`` registers the exports (path, venue, symbol); those whose header lacks ``timestamp`` or ``trades`` are not
    checked.  ``problem`` is not_delivered (only the file has the minute), not_exported (only the collector has it) or
    differs; a null count equals only a null one.
    """
    lines = split_lines(csv_lines)
    position = lambda name: F.array_position("fields", name).cast("int").alias(f"_{name}")
    heads = lines.filter("line_no = 1").dropDuplicates(["path"]).select("path", position("timestamp"), position("trades"))
    heads = heads.filter("_timestamp > 0 and _trades > 0")
    checked = files.join(heads, "path", "left_semi").select("path", *SERIES_KEYS)

    def side(counts: DataFrame, name: str) -> DataFrame:
        return counts.select("path", *SERIES_KEYS, "timestamp", F.struct("trades").alias(name))

    exported = side(checked.join(exported_counts(lines, heads), "path"), "exported")
    delivered = side(checked.join(delivered_counts(trade_counts), list(SERIES_KEYS)), "delivered")
    both = exported.join(delivered, ["path", *SERIES_KEYS, "timestamp"], "full")
    count: dict[str, Column] = {name: F.col(f"{name}.trades") for name in ("exported", "delivered")}
    problem = (
        F.when(F.col("delivered").isNull(), "not_delivered")
        .when(F.col("exported").isNull(), "not_exported")
        .when(~count["exported"].eqNullSafe(count["delivered"]), "differs")
    )
    return both.select(
        "path", *SERIES_KEYS, "timestamp",
        count["exported"].alias("file_trades"), count["delivered"].alias("delivered_trades"), problem.alias("problem"),
    ).filter("problem is not null")
