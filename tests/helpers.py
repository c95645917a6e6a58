"""Comparison of Spark results with reference SQL run on DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = [
    "credit_lines_int",
    "credit_lines_text",
    "credit_lines_2021",
    "pdf_extractions",
    "catalog_responses",
    "portal_pages",
    "lake_objects",
    "csv_files",
    "listed_resources",
    "agency_name_reviews",
]


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bytes | bytearray | memoryview):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    # Numbers come last, and by size, so that their last digits seldom decide the order.
    exact = tuple((x is None, repr(x)) for x in row if not isinstance(x, float))
    return exact, tuple(x for x in row if isinstance(x, float))


def normalize(rows, digits: int = 10) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def close(a, b, tolerance: float) -> bool:
    """Whether two values agree, numbers within a part of their size: sums depend on the order of their rows."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tolerance) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance)
    return a == b


def assert_matches_sql(df, root: str, sql: str, drop: tuple[str, ...] = (), digits: int = 10) -> None:
    """The DataFrame and the SQL give the same columns and the same multiset of rows."""
    cols, expected = duck_rows(root, sql)
    keep = [i for i, c in enumerate(cols) if c not in drop]
    expected = [tuple(r[i] for i in keep) for r in expected]
    cols = [cols[i] for i in keep]
    got_df = df.drop(*drop) if drop else df
    assert got_df.columns == cols, f"columns differ: {got_df.columns} vs {cols}"
    got = normalize(got_df.collect(), digits)
    exp = normalize(expected, digits)
    assert len(got) == len(exp), f"row counts differ: {len(got)} vs {len(exp)}"
    for g, e in zip(got, exp):
        assert close(g, e, 10.0 ** (1 - digits)), f"first differing row:\n spark {g}\n sql   {e}"
