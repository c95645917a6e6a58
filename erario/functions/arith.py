"""Arithmetic helpers shared by the fact, reports and audits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(col: Column | str) -> Column:
    """Sum of the non-NULL values as a double; NULL when there are none. Its last digits may depend on the order of the rows."""
    return F.sum(F.col(col) if isinstance(col, str) else col)


def round_half_away(col: Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, halves away from zero, never -0.0."""
    scale = float(10**digits)
    return F.round(col * scale) / scale + F.lit(0.0)


def pct_of(num: Column, den: Column) -> Column:
    """``num / den * 100`` rounded to two decimals; callers guard ``den`` against 0."""
    return round_half_away(num / den * F.lit(100.0))


def sql_pct_of(num: str, den: str) -> str:
    """DuckDB form of :func:`pct_of`."""
    return f"(round(({num}) / ({den}) * 100.0 * 100.0) / 100.0 + 0.0)"


def execution_rate(spent: Column, credit: Column) -> Column:
    """Execution rate of one line in percent (two decimals), 0 when the credit is not positive."""
    return F.when(credit > 0, pct_of(spent, credit)).otherwise(F.lit(0.0))
