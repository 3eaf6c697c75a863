"""Compare a Spark result with a DuckDB result of reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, (np.datetime64,)):
        return pd.Timestamp(v).isoformat()
    return v


def rows_of(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in df[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (2, str(v)) for v in row)


def _close(a, b, rtol, atol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "nan" or b == "nan":
            return a == b
        try:
            return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, int) and isinstance(b, int):
        return a == b
    return str(a) == str(b)


def spark_rows(df, cols) -> list[tuple]:
    return [tuple(_norm_value(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(rel, cols) -> list[tuple]:
    names = rel.columns
    missing = [c for c in cols if c not in names]
    if missing:
        raise AssertionError(f"reference lacks columns {missing}")
    idx = [names.index(c) for c in cols]
    return [tuple(_norm_value(row[i]) for i in idx) for row in rel.fetchall()]


def compare_query(spark_df, duck_rel, cols=None, rtol=1e-9, atol=1e-9) -> list[str]:
    """Multiset comparison of a Spark DataFrame with a DuckDB relation."""
    cols = list(cols or spark_df.columns)
    return compare_rows(spark_rows(spark_df, cols), duck_rows(duck_rel, cols), rtol, atol)


def compare(spark_df: pd.DataFrame, duck_df: pd.DataFrame, cols=None, rtol=1e-9, atol=1e-9) -> list[str]:
    """Multiset comparison of two pandas frames."""
    cols = list(cols or spark_df.columns)
    return compare_rows(rows_of(spark_df, cols), rows_of(duck_df, cols), rtol, atol)


def compare_rows(a, b, rtol=1e-9, atol=1e-9) -> list[str]:
    """Multiset comparison; returns a list of differences (empty when equal)."""
    a = sorted(a, key=_key)
    b = sorted(b, key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs reference {len(b)}")
    bad = 0
    for x, y in zip(a, b):
        if not all(_close(u, v, rtol, atol) for u, v in zip(x, y)):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs:\n  spark     {x}\n  reference {y}")
    if bad:
        problems.append(f"{bad} differing rows of {len(a)}")
    return problems
