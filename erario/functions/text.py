"""Text helpers that stay inside Spark's generated code (no Python UDFs)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def clean_text(col: Column | str) -> Column:
    """Trim leading and trailing Unicode white space; keep case, accents and inner spaces.

    Spark's ``trim`` removes only ASCII spaces, so agency names padded with
    no-break spaces would otherwise stay distinct. ``btrim`` with the white
    space set runs natively on the UTF-8 bytes. NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE))


def starts_with_any(col: Column, prefixes: list[str]) -> Column:
    """True when ``col`` starts with one of ``prefixes`` (plain text, no pattern).

    One anchored alternation evaluates the column once, where a chain of
    ``startswith`` terms would recompute it per prefix inside a filter.
    """
    pattern = "^(?:" + "|".join(re.escape(p).replace("\\ ", " ") for p in prefixes) + ")"
    return col.rlike(pattern)


def truncate_label(code: Column, name: Column, width: int, sep: str) -> Column:
    """Chart label ``code<sep>name`` with the name cut to ``width`` code points, 'None' for NULL."""
    shown = F.coalesce(F.substring(name, 1, width), F.lit("None"))
    return F.concat(code.cast("string"), F.lit(sep), shown)


def sql_clean_text(expr: str) -> str:
    """DuckDB form of :func:`clean_text`, for reference SQL over the same tables."""
    return f"trim({expr}, '{WHITE_SPACE}')"
