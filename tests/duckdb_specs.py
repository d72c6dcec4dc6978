"""Comparison of a job's result with its DuckDB specification over the same tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import duckdb

TABLES = ["ratings", "movies", "movie_credits", "user_tags", "watch_events", "members", "raw_rating_lines",
          "player_pings"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[dict]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [dict(zip(names, row)) for row in cur.fetchall()]


def norm(v):
    """Comparable form of a value: instants in naive UTC, NaN as a marker, sequences as tuples."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, date):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((0, "") if x is None else (1, repr(round(x, 4)) if isinstance(x, float) else repr(x))
                 for x in row)


def _close(a, e) -> bool:
    if isinstance(a, float) and isinstance(e, float):
        return math.isclose(a, e, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(e, tuple):
        return len(a) == len(e) and all(_close(x, y) for x, y in zip(a, e))
    if isinstance(a, (int, float)) and isinstance(e, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(e), rel_tol=1e-9, abs_tol=1e-9)
    return a == e


def compare(actual_rows: list[tuple], expected_rows: list[tuple]) -> list:
    actual = sorted(actual_rows, key=_sort_key)
    expected = sorted(expected_rows, key=_sort_key)
    if len(actual) != len(expected):
        return [("row count", len(actual), len(expected))]
    return [(a, e) for a, e in zip(actual, expected) if not _close(a, e)]


def assert_same(sdf, data_dir: str, sql: str):
    columns = sdf.columns
    names, records = duckdb_rows(data_dir, sql)
    missing = [c for c in columns if c not in names]
    assert not missing, f"specification lacks columns {missing}"
    expected = [tuple(norm(rec[c]) for c in columns) for rec in records]
    actual = [tuple(norm(r[c]) for c in columns) for r in sdf.collect()]
    diffs = compare(actual, expected)
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
