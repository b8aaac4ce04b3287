"""Compare a job's rows with the rows of its reference SQL run in DuckDB.

Rows are compared as multisets: both sides are sorted on every column
(floats rounded for sorting only) and then matched cell by cell, floats
within a relative and absolute tolerance.
"""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

REL_TOL = 1e-9
ABS_TOL = 1e-9


def duckdb_rows(sql: str, tables_dir: str) -> pd.DataFrame:
    """Run ``sql`` with every ``<name>.parquet`` of the folder as a view ``name``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, dict):
        return tuple(_cell(x) for x in v.values())
    if isinstance(v, bytes):
        return v
    return v


def _sort_key(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, float)):
        return (1, round(float(v), 6))
    if isinstance(v, tuple):
        return (2, tuple(_sort_key(x) for x in v))
    return (3, str(v))


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_cell(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def differences(actual: pd.DataFrame, expected: pd.DataFrame, limit: int = 5) -> list[str]:
    """Human-readable differences between two results; empty when they match."""
    problems = []
    if list(actual.columns) != list(expected.columns):
        problems.append(f"columns {list(actual.columns)} != {list(expected.columns)}")
        return problems
    a = sorted(rows_of(actual), key=lambda r: tuple(_sort_key(v) for v in r))
    e = sorted(rows_of(expected), key=lambda r: tuple(_sort_key(v) for v in r))
    if len(a) != len(e):
        problems.append(f"{len(a)} rows != {len(e)} expected")
    for ra, re_ in zip(a, e):
        if not all(_close(x, y) for x, y in zip(ra, re_)):
            problems.append(f"row {ra} != expected {re_}")
            if len(problems) >= limit:
                break
    return problems
