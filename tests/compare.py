"""Helpers to compare a Spark result with a DuckDB reference result, row for row."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

SOURCE_TABLES = ("award_rows", "award_updates", "load_log")


def data_dir(scale: str) -> str:
    """A data folder under TEST_DATA_DIR, e.g. 'sf0.01' or 'odd'."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if a == b:
            return True
        return abs(a - b) <= rel * max(abs(a), abs(b), 1e-300)
    return a == b


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0) for v in row)


def compare_rows(
    spark_cols: list[str],
    spark_rows: list[tuple],
    ref_cols: list[str],
    ref_rows: list[tuple],
    ordered: bool = False,
    rel: float = 1e-9,
) -> list[str]:
    """Differences between two results (empty when they agree); unordered unless `ordered`."""
    problems = []
    if [c.lower() for c in spark_cols] != [c.lower() for c in ref_cols]:
        problems.append(f"columns differ: {spark_cols} vs {ref_cols}")
        return problems
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in ref_rows]
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
        return problems
    if not ordered:
        a = sorted(a, key=_sort_key)
        b = sorted(b, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        for c, u, w in zip(spark_cols, x, y):
            if not _close(u, w, rel):
                problems.append(f"row {i} column {c}: {u!r} vs {w!r}")
                if len(problems) > 10:
                    return problems
    return problems
