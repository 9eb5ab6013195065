"""Small helpers shared by the tests."""

from __future__ import annotations

import collections
from pathlib import Path

import duckdb

from tablesync.plans import  loads


def duck(data_dir: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM '{f}'")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    return value


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)
