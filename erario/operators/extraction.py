"""Gating and staging of records extracted from budget PDFs.

The extractor emits every field as text. Records pass a format gate, are
typed and trimmed, must fall in valid ranges and must not carry an equipment
description as agency name. Rejected records are kept in a quarantine with
the first rule they fail, so accepted plus rejected always equals the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions import INTEGER_TEXT, NUMBER_TEXT, clean_text, starts_with_any
from erario.operators.staging import load_stamp

SOURCE_PDF = "pdf_extraction"
RAW_COLUMNS = ["inciso", "denominacion_inciso", "categoria", "monto", "fiscal_year", "pdf_source_file"]
STAGED_COLUMNS = RAW_COLUMNS + ["data_source", "loaded_at"]

# Upstream gate: largest accepted amount and accepted year range.
MAX_AMOUNT = 1e15
GATE_YEARS = (1985, 2030)
# Staging ranges: agency codes and fiscal years, both inclusive.
AGENCY_RANGE = (1, 36)
YEAR_RANGE = (2000, 2030)
# Lower-cased name prefixes that mark equipment descriptions rather than agencies
# (a trailing space is part of the prefix).
JUNK_NAME_PREFIXES = [
    "tic ",
    "hardware",
    "software",
    "notebook",
    "pc ",
    "unidad ",
    "lockers",
    "cajoneras",
    "heladera",
    "sill",
    "computador",
    "reloj ",
    "cambio de",
]
MIN_NAME_LENGTH = 4


def _well_formed(c: str, pattern: str) -> Column:
    return F.col(c).isNull() | F.col(c).rlike(pattern)


def _rules(gate_years=GATE_YEARS, max_amount=MAX_AMOUNT, agency_range=AGENCY_RANGE,
            year_range=YEAR_RANGE, prefixes=None) -> list[tuple[str, Column]]:
    """The ordered rules, each as (reason, column that is true when the record fails it)."""
    prefixes = JUNK_NAME_PREFIXES if prefixes is None else prefixes
    code = F.col("inciso").try_cast("bigint")
    year = F.col("fiscal_year").try_cast("bigint")
    amount = F.col("monto").try_cast("double")
    name = clean_text(F.col("denominacion_inciso"))
    malformed = ~(
        _well_formed("inciso", INTEGER_TEXT)
        & _well_formed("fiscal_year", INTEGER_TEXT)
        & _well_formed("monto", NUMBER_TEXT)
    )
    gate = ~(
        (F.col("monto").isNull() | (amount <= F.lit(max_amount)))
        & (F.col("fiscal_year").isNull() | year.between(*gate_years))
    )
    missing = code.isNull() | amount.isNull() | year.isNull() | name.isNull()
    out_of_range = ~(code.between(*agency_range) & year.between(*year_range) & (amount > 0))
    short = F.length(name) < MIN_NAME_LENGTH
    junk = starts_with_any(F.lower(name), prefixes)
    return [
        ("malformed", F.coalesce(malformed, F.lit(True))),
        ("gate", F.coalesce(gate, F.lit(True))),
        ("missing", missing),
        ("range", F.coalesce(out_of_range, F.lit(True))),
        ("short_name", F.coalesce(short, F.lit(True))),
        ("junk_name", F.coalesce(junk, F.lit(False))),
    ]


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    expr = None
    for reason, failed in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def validate_extractions(raw: DataFrame) -> DataFrame:
    """Records whose numbers are well formed, amount at most 1e15 and year in 1985-2030, as text."""
    checks = dict(_rules())
    return raw.filter(~checks["malformed"] & ~checks["gate"]).select(*RAW_COLUMNS)


def gate_rejections(raw: DataFrame) -> DataFrame:
    """The records that :func:`validate_extractions` drops, with ``failed_field``: the first of code, amount and year that is at fault."""
    year = F.col("fiscal_year").try_cast("bigint").between(*GATE_YEARS)
    sound = [
        ("inciso", _well_formed("inciso", INTEGER_TEXT)),
        ("monto", _well_formed("monto", NUMBER_TEXT) & (F.col("monto").isNull() | (F.col("monto").try_cast("double") <= MAX_AMOUNT))),
        ("fiscal_year", _well_formed("fiscal_year", INTEGER_TEXT) & (F.col("fiscal_year").isNull() | year)),
    ]
    failed = _first_failure([(field, ~F.coalesce(ok, F.lit(False))) for field, ok in sound])
    return raw.select(*RAW_COLUMNS, failed.alias("failed_field")).filter(F.col("failed_field").isNotNull())


def stage_pdf(raw: DataFrame, at: str | None = None) -> DataFrame:
    """Gated records typed (codes and years as longs, amount as double), trimmed and tagged."""
    return type_extractions(validate_extractions(raw), at)


def type_extractions(gated: DataFrame, at: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type, trim and tag gated records; ``keep`` names further columns to pass on."""
    return gated.select(
        *keep,
        F.col("inciso").try_cast("bigint").alias("inciso"),
        clean_text("denominacion_inciso").alias("denominacion_inciso"),
        clean_text("categoria").alias("categoria"),
        F.col("monto").try_cast("double").alias("monto"),
        F.col("fiscal_year").try_cast("bigint").alias("fiscal_year"),
        clean_text("pdf_source_file").alias("pdf_source_file"),
        F.lit(SOURCE_PDF).alias("data_source"),
        load_stamp(at).alias("loaded_at"),
    )


def pdf_valid_ranges(staged: DataFrame) -> DataFrame:
    """Staged records with code 1-36, year 2000-2030, positive amount and a name."""
    return staged.filter(
        F.col("inciso").between(*AGENCY_RANGE)
        & F.col("fiscal_year").between(*YEAR_RANGE)
        & (F.col("monto") > 0)
        & F.col("denominacion_inciso").isNotNull()
    )


def pdf_junk_names(ranged: DataFrame, prefixes: list[str] | None = None) -> DataFrame:
    """Records whose trimmed name is longer than 3 and starts with no junk prefix, in any case."""
    prefixes = JUNK_NAME_PREFIXES if prefixes is None else prefixes
    name = F.col("denominacion_inciso")
    return ranged.filter((F.length(name) >= MIN_NAME_LENGTH) & ~starts_with_any(F.lower(name), prefixes))


def stg_pdf_extractions(raw: DataFrame, at: str | None = None) -> DataFrame:
    """Gated, typed, range-checked records cleared of junk names (a lazy view)."""
    return pdf_junk_names(pdf_valid_ranges(stage_pdf(raw, at)))


def with_rejection_reason(raw: DataFrame) -> DataFrame:
    """Every raw record with ``reason``: the first rule it fails, NULL when it is accepted."""
    return raw.select(*RAW_COLUMNS, _first_failure(_rules()).alias("reason"))


def extraction_rejections(raw: DataFrame) -> DataFrame:
    """The quarantine: raw records that do not reach the staged table, with the first failed rule."""
    return with_rejection_reason(raw).filter(F.col("reason").isNotNull())


def with_only_bad_code(raw: DataFrame) -> DataFrame:
    """Rejected records that would be accepted if only their agency code were a valid one."""
    tagged = with_rejection_reason(raw).filter(F.col("reason").isNotNull()).withColumn("_code", F.col("inciso"))
    mended = tagged.withColumn("inciso", F.lit(str(AGENCY_RANGE[0]))).filter(_first_failure(_rules()).isNull())
    return mended.withColumn("inciso", F.col("_code")).drop("_code", "reason")


def split_extractions(raw: DataFrame, at: str | None = None) -> tuple[DataFrame, DataFrame]:
    """One classification pass giving (staged records, quarantined records)."""
    tagged = with_rejection_reason(raw)
    accepted = type_extractions(tagged.filter(F.col("reason").isNull()).select(*RAW_COLUMNS), at)
    return accepted, tagged.filter(F.col("reason").isNotNull())


def _sql_rules() -> dict[str, str]:
    from erario.functions import sql_clean_text

    name = sql_clean_text("denominacion_inciso")
    code, year, amount = "TRY_CAST(inciso AS BIGINT)", "TRY_CAST(fiscal_year AS BIGINT)", "TRY_CAST(monto AS DOUBLE)"
    junk = " OR ".join(f"starts_with(lower({name}), '{p}')" for p in JUNK_NAME_PREFIXES)
    return {
        "malformed": (
            f"NOT ((inciso IS NULL OR regexp_matches(inciso, '{INTEGER_TEXT}')) "
            f"AND (fiscal_year IS NULL OR regexp_matches(fiscal_year, '{INTEGER_TEXT}')) "
            f"AND (monto IS NULL OR regexp_matches(monto, '{NUMBER_TEXT}')))"
        ),
        "gate": (
            f"NOT coalesce((monto IS NULL OR {amount} <= {MAX_AMOUNT}) "
            f"AND (fiscal_year IS NULL OR {year} BETWEEN {GATE_YEARS[0]} AND {GATE_YEARS[1]}), false)"
        ),
        "missing": f"({code} IS NULL OR {amount} IS NULL OR {year} IS NULL OR {name} IS NULL)",
        "range": (
            f"NOT coalesce({code} BETWEEN {AGENCY_RANGE[0]} AND {AGENCY_RANGE[1]} "
            f"AND {year} BETWEEN {YEAR_RANGE[0]} AND {YEAR_RANGE[1]} AND {amount} > 0, false)"
        ),
        "short_name": f"length({name}) < {MIN_NAME_LENGTH}",
        "junk_name": f"({junk})",
    }


def _sql_reason() -> str:
    rules = _sql_rules()
    whens = " ".join(f"WHEN {cond} THEN '{reason}'" for reason, cond in rules.items())
    return f"CASE {whens} END"


_RAW = ", ".join(RAW_COLUMNS)
# Reference SQL (DuckDB) over ``pdf_extractions``.
EXTRACTION_REJECTIONS_SQL = (
    f"SELECT * FROM (SELECT {_RAW}, {_sql_reason()} AS reason FROM pdf_extractions) WHERE reason IS NOT NULL"
)
VALIDATE_EXTRACTIONS_SQL = (
    f"SELECT {_RAW} FROM pdf_extractions WHERE NOT ({_sql_rules()['malformed']}) AND NOT ({_sql_rules()['gate']})"
)


def _sql_typed(source_sql: str) -> str:
    from erario.functions import sql_clean_text

    return (
        "SELECT TRY_CAST(inciso AS BIGINT) AS inciso, "
        f"{sql_clean_text('denominacion_inciso')} AS denominacion_inciso, "
        f"{sql_clean_text('categoria')} AS categoria, TRY_CAST(monto AS DOUBLE) AS monto, "
        f"TRY_CAST(fiscal_year AS BIGINT) AS fiscal_year, {sql_clean_text('pdf_source_file')} AS pdf_source_file, "
        f"'{SOURCE_PDF}' AS data_source, current_timestamp AS loaded_at FROM ({source_sql})"
    )


STAGE_PDF_SQL = _sql_typed(VALIDATE_EXTRACTIONS_SQL)
PDF_VALID_RANGES_SQL = (
    f"SELECT * FROM ({STAGE_PDF_SQL}) WHERE inciso BETWEEN {AGENCY_RANGE[0]} AND {AGENCY_RANGE[1]} "
    f"AND fiscal_year BETWEEN {YEAR_RANGE[0]} AND {YEAR_RANGE[1]} AND monto > 0 AND denominacion_inciso IS NOT NULL"
)
_JUNK_SQL = " OR ".join(f"starts_with(lower(denominacion_inciso), '{p}')" for p in JUNK_NAME_PREFIXES)
PDF_JUNK_NAMES_SQL = (
    f"SELECT * FROM ({PDF_VALID_RANGES_SQL}) WHERE length(denominacion_inciso) >= {MIN_NAME_LENGTH} "
    f"AND NOT ({_JUNK_SQL})"
)
STG_PDF_EXTRACTIONS_SQL = PDF_JUNK_NAMES_SQL
