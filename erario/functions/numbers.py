"""Strict text-to-number parsing.

Spark's casts accept forms such as ``12d``, `` 12`` or ``NaN``; the budget
rules accept only plain decimal text, so every parse is guarded by a pattern
and then done with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus, ASCII digits.
INTEGER_TEXT = r"^-?[0-9]+\z"
# Optional minus, ASCII digits, optionally a dot and more digits.
NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"


def integer_text_to_long(col: Column) -> Column:
    """Integer text as a long; anything else (or out of 64-bit range) is NULL."""
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast("bigint"))


def number_text_to_double(col: Column) -> Column:
    """Dot-decimal text as a double; anything else is NULL."""
    return F.when(col.rlike(NUMBER_TEXT), col.try_cast("double"))


def parse_decimal_comma(col: Column) -> Column:
    """Decimal-comma amount text as a double.

    Every ',' becomes '.', and the result counts only when it is a plain
    decimal: '208384,25' -> 208384.25, '1,234' -> 1.234, while '1.234.567,50',
    '', 'n/a', '-' and ' 1200,50' become NULL (the row itself is kept).
    """
    return number_text_to_double(F.replace(col, F.lit(","), F.lit(".")))


def sql_parse_decimal_comma(expr: str) -> str:
    """DuckDB form of :func:`parse_decimal_comma`, for reference SQL."""
    dotted = f"replace({expr}, ',', '.')"
    return f"CASE WHEN regexp_matches({dotted}, '{NUMBER_TEXT}') THEN TRY_CAST({dotted} AS DOUBLE) END"
