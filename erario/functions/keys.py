"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written in place of a NULL key part, so that NULL and '' hash differently.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the key parts' texts joined by '-', NULL as a fixed placeholder."""
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_KEY_PART))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))


def sql_surrogate_key(*exprs: str) -> str:
    """DuckDB form of :func:`surrogate_key`, for reference SQL."""
    parts = ", ".join(f"coalesce(CAST({e} AS VARCHAR), '{NULL_KEY_PART}')" for e in exprs)
    return f"md5(concat_ws('-', {parts}))"
