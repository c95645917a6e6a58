"""Column-level helpers: text cleaning, number parsing, keys and arithmetic."""

from erario.functions.text import clean_text, sql_clean_text, starts_with_any, truncate_label
from erario.functions.numbers import (
    INTEGER_TEXT,
    NUMBER_TEXT,
    integer_text_to_long,
    number_text_to_double,
    parse_decimal_comma,
    sql_parse_decimal_comma,
)
from erario.functions.keys import sql_surrogate_key, surrogate_key
from erario.functions.arith import (
    total,
    execution_rate,
    pct_of,
    round_half_away,
    sql_pct_of,
)

__all__ = [
    "INTEGER_TEXT",
    "NUMBER_TEXT",
    "clean_text",
    "total",
    "execution_rate",
    "integer_text_to_long",
    "number_text_to_double",
    "parse_decimal_comma",
    "pct_of",
    "round_half_away",
    "sql_clean_text",
    "sql_parse_decimal_comma",
    "sql_pct_of",
    "sql_surrogate_key",
    "starts_with_any",
    "surrogate_key",
    "truncate_label",
]
