"""Comparing a Spark result with a equivalent result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = ("chartevents", "labevents", "itemid_to_variable_map", "admissions", "hospitals",
              "users", "question_log", "meld_cohort")


def duck_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with each raw table as a view under its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat(sep=" ") if isinstance(v, dt.datetime) else v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def normalise_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in columns if c not in names]
    assert not missing, f"equivalent SQL lacks columns {missing}"
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def diff(spark_df, con, sql: str, limit: int = 5) -> list[str]:
    """Differences between a Spark frame and a equivalent SQL result, empty when they agree."""
    cols = spark_df.columns
    left = normalise_rows(spark_rows(spark_df))
    right = normalise_rows(duck_rows(con, sql, cols))
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs SQL {len(right)}")
    for a, b in zip(left, right):
        if not close(a, b):
            problems.append(f"spark {a}\n  SQL   {b}")
            if len(problems) >= limit:
                break
    return problems
