"""Live thresholds, known shocks and trade counts on small cases whose results are worked out by hand."""

import datetime as dt

import numpy as np
import pytest
from candlewatch.operators.features import prepared_features
from candlewatch.schema import METHODS
from candlewatch.sources.bars import current_bars
from candlewatch.sources.trade_check import trade_count_problems


def test_trade_counts(spark):
    # Made-up exports of one series: the second lacks a trades column, the third repeats the first's minutes.
    texts = {
        "a.csv": ["trades,timestamp\r", "5,60000\r", '"7","120000"\r', "9,120000\r", "n/a,180000\r", "1.5,240000\r", "3,soon\r", "4,300000\r"],
        "b.csv": ["timestamp,close", "60000,1"],
        "c.csv": ["timestamp,trades", "6e4,5"],
        "unlisted.csv": ["timestamp,trades", "60000,8"],
    }
    lines = [(path, n, line) for path, file in texts.items() for n, line in enumerate(file, 1)] * 2
    files = [("a.csv", "v", "S"), ("b.csv", "v", "S"), ("c.csv", "v", "s"), ("gone.csv", "v", "S")]
    at = lambda minute: dt.datetime(2025, 1, 1, 0, minute)
    delivered = [("v", "S", 60000, 5, at(1)), ("v", "S", 120000, 7, at(9)), ("v", "S", 120000, 6, at(2)), ("v", "S", 180000, None, at(1)),
                 ("v", "S", 240000, 1, at(1)), ("v", "S", 360000, None, at(1)), ("w", "S", 60000, 1, at(1))]
    found = trade_count_problems(
        spark.createDataFrame(files, "path string, venue string, symbol string"),
        spark.createDataFrame(lines, "path string, line_no long, line string"),
        spark.createDataFrame(delivered * 2, "venue string, symbol string, timestamp long, trades long, received_at timestamp"),
    )
    assert sorted(tuple(r) for r in found.collect()) == [
        ("a.csv", "v", "S", 240000, None, 1, "differs"),
        ("a.csv", "v", "S", 300000, 4, None, "not_delivered"),
        ("a.csv", "v", "S", 360000, None, None, "not_exported"),
        ("c.csv", "v", "s", 60000, 5, None, "not_delivered"),
    ]
