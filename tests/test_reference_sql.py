"""Every query with a SQL statement returns what DuckDB returns for that statement.

Runs over the smallest scale and over the odd-rows tables (nulls, NaN, repeats,
revisions, repeated keys).  Differing rows tied on ``received_at`` may resolve
to any one of them, so for the odd tables the comparison uses a copy in which
such ties are resolved up front; tie handling itself is checked in test_bars.
"""

from __future__ import annotations

import os
import shutil

import duckdb
import pytest

from candlewatch.plans import jobs
from candlewatch.plans.reference_sql import reference_sql
from compare import assert_same, duckdb_frame

STATEMENTS = reference_sql()
# Four-decimal rounding of a mean that sits on a half may go either way with summation order.
ABS_TOLERANCE = {"hourly_profile": 1.01e-4, "venue_hourly_profile": 1.01e-4}


@pytest.fixture(scope="module")
def odd_untied(data_dir, tmp_path_factory):
    src = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if not os.path.isdir(src):
        src = os.path.join(data_dir, "odd")
    if not os.path.isdir(src):
        pytest.skip("no odd-rows tables")
    out = tmp_path_factory.mktemp("odd_untied")
    con = duckdb.connect()
    con.execute(
        f"""COPY (SELECT * EXCLUDE (rk) FROM (
              SELECT *, dense_rank() OVER (PARTITION BY venue, symbol, timestamp, received_at
                                           ORDER BY open, high, low, close, volume) AS rk
              FROM read_parquet('{src}/candles.parquet')) WHERE rk = 1)
            TO '{out}/candles.parquet' (FORMAT parquet)"""
    )
    for t in ("candle_files", "csv_lines", "trade_counts", "venues"):
        shutil.copy(os.path.join(src, f"{t}.parquet"), out / f"{t}.parquet")
    return str(out)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_smallest_scale(spark, data_dir, name):
    tables = os.path.join(data_dir, "sf0.001")
    got = getattr(jobs, name)(spark, tables)
    assert_same(got, duckdb_frame(tables, STATEMENTS[name]), abs_tol=ABS_TOLERANCE.get(name, 1e-9))


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_odd_rows(spark, odd_untied, name):
    got = getattr(jobs, name)(spark, odd_untied)
    assert_same(got, duckdb_frame(odd_untied, STATEMENTS[name]), abs_tol=ABS_TOLERANCE.get(name, 1e-9))
