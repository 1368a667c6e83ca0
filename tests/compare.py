"""Comparison of Spark results with DuckDB reference SQL, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("player_weeks", "stat_corrections", "game_schedule", "run_settings", "lineitem")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalize(rows, digits: int = 9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def assert_same(spark_df, con, sql: str, digits: int = 9) -> int:
    """Assert equal row multisets (doubles compared at ``digits`` decimals); return the row count."""
    got = normalize([tuple(r) for r in spark_df.collect()], digits)
    want = normalize(con.execute(sql).fetchall(), digits)
    assert len(got) == len(want), f"row counts differ: spark {len(got)}, sql {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first differing row:\nspark {g}\nsql   {w}"
    assert list(spark_df.columns) == [d[0] for d in con.execute(sql).description]
    return len(got)
