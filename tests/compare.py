"""Order-insensitive comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("candles", "candle_files", "csv_lines", "trade_counts", "venues")


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, datetime.date):  # DuckDB's frames hold dates as timestamps
        v = pd.Timestamp(v)
        return v.tz_localize(None) if v.tzinfo else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) if isinstance(v, str) else (1, v) for v in row)


def _rows(df: pd.DataFrame, columns):
    rows = [tuple(_norm(v) for v in r) for r in df[list(columns)].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: _sort_key(tuple(x if not isinstance(x, float) else round(x, 6) for x in r)))


def _close(a, b, rel=1e-6, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, max_report: int = 5, abs_tol: float = 1e-9) -> None:
    """The Spark result and ``expected`` hold the same rows (floats to a relative 1e-6; null and NaN alike)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    g, e = _rows(got, got.columns), _rows(expected, expected.columns)
    bad = [(x, y) for x, y in zip(g, e) if not all(_close(a, b, abs_tol=abs_tol) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:max_report]}"
