"""Staging of the three credit-line layouts into one typed, trimmed table.

Each layout is typed on its own before the union, because the same column
holds integers in one layout and decimal-comma text in another. Rows without
a year or agency code are dropped; everything else, duplicates included, stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erario.functions import clean_text, parse_decimal_comma

SOURCE_INT = "credits_2011_2019"
SOURCE_TEXT = "credits_2020_resumen"
SOURCE_2021 = "credits_2021"
CREDIT_SOURCES = (SOURCE_INT, SOURCE_TEXT, SOURCE_2021)

# Last year of the yearly files with integer amounts.
LAST_INT_YEAR = 2019

# Raw column of each staged field, per layout (year, codes, five names, three amounts).
INT_LAYOUT = {
    "fiscal_year": "a_o",
    "org_id": "org_id",
    "org_nombre": "org_nombre",
    "ue_id": "ue_id",
    "ue_nombre": "ue_nombre",
    "area_programatica": "ap_nombre",
    "programa": "programa_nombre",
    "tipo_gasto": "tipo_gasto_nombre",
    "monto_aprobado": "monto_aprobado",
    "monto_vigente": "monto_vigente",
    "monto_ejecutado": "monto_ejecutado",
}
TEXT_LAYOUT = dict(INT_LAYOUT)
LAYOUT_2021 = {
    "fiscal_year": "a_o",
    "org_id": "organismo_codigo",
    "org_nombre": "organismo_nombre",
    "ue_id": "ue_codigo",
    "ue_nombre": "ue_nombre",
    "area_programatica": "ap_nombre",
    "programa": "programa_nombre",
    "tipo_gasto": "tipo_gasto_nombre",
    "monto_aprobado": "credito",
    "monto_vigente": "credito",
    "monto_ejecutado": "ejecutado",
}

STAGED_COLUMNS = [
    "fiscal_year",
    "org_id",
    "org_nombre",
    "ue_id",
    "ue_nombre",
    "area_programatica",
    "programa",
    "tipo_gasto",
    "monto_aprobado",
    "monto_vigente",
    "monto_ejecutado",
    "data_source",
    "loaded_at",
]
_TEXT_FIELDS = ("org_nombre", "ue_nombre", "area_programatica", "programa", "tipo_gasto")
_AMOUNT_FIELDS = ("monto_aprobado", "monto_vigente", "monto_ejecutado")


def load_stamp(at: str | None = None) -> Column:
    """The run's load timestamp: one value for the whole query, or a pinned one."""
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def _amount(raw: DataFrame, name: str) -> Column:
    """Integer amounts are widened to double; text amounts are parsed as decimal-comma."""
    dtype = raw.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return parse_decimal_comma(F.col(name))
    return F.col(name).cast("double")


def stage_credit_layout(raw: DataFrame, layout: dict[str, str], source: str | Column, at: str | None = None) -> DataFrame:
    """Type, trim and tag one credit layout, keeping rows with a year and an agency code."""
    year, org = layout["fiscal_year"], layout["org_id"]
    cols = [
        F.col(year).cast("bigint").alias("fiscal_year"),
        F.col(org).cast("bigint").alias("org_id"),
    ]
    for field in ("org_nombre", "ue_id", "ue_nombre", "area_programatica", "programa", "tipo_gasto"):
        src = F.col(layout[field])
        cols.append((clean_text(src) if field in _TEXT_FIELDS else src.cast("bigint")).alias(field))
    for field in _AMOUNT_FIELDS:
        cols.append(_amount(raw, layout[field]).alias(field))
    cols += [F.lit(source).alias("data_source"), load_stamp(at).alias("loaded_at")]
    return raw.filter(F.col(year).isNotNull() & F.col(org).isNotNull()).select(*cols)


def stage_credits_int(raw: DataFrame, at: str | None = None) -> DataFrame:
    """2011-2019 lines with integer amounts."""
    return stage_credit_layout(raw, INT_LAYOUT, SOURCE_INT, at)


def stage_credits_str(raw: DataFrame, at: str | None = None) -> DataFrame:
    """2020 and summary lines with decimal-comma text amounts; unparseable amounts become NULL."""
    return stage_credit_layout(raw, TEXT_LAYOUT, SOURCE_TEXT, at)


def stage_credits_2021(raw: DataFrame, at: str | None = None) -> DataFrame:
    """2021 lines: own column names, one credit amount filling approved and current."""
    return stage_credit_layout(raw, LAYOUT_2021, SOURCE_2021, at)


def stg_budget_credits(raw_int: DataFrame, raw_text: DataFrame, raw_2021: DataFrame, at: str | None = None) -> DataFrame:
    """All staged credit lines of the three layouts, duplicates kept (a lazy view)."""
    return (
        stage_credits_int(raw_int, at)
        .unionByName(stage_credits_str(raw_text, at))
        .unionByName(stage_credits_2021(raw_2021, at))
    )


def stage_file_credits(lines: DataFrame, at: str | None = None) -> DataFrame:
    """Credit lines read from landed files, in the shape of :func:`stg_budget_credits`; the layout and year of a line tell its source."""
    source = F.when(F.col("layout") == "2021", SOURCE_2021).when(F.col("fiscal_year") <= LAST_INT_YEAR, SOURCE_INT).otherwise(SOURCE_TEXT)
    return stage_credit_layout(lines, INT_LAYOUT | {"fiscal_year": "fiscal_year"}, source, at)


def require_keys(raw_int: DataFrame, raw_text: DataFrame, raw_2021: DataFrame) -> DataFrame:
    """Rows each layout drops for a missing year, agency code or both; all nine cells present."""
    parts = []
    for raw, layout, source in (
        (raw_int, INT_LAYOUT, SOURCE_INT),
        (raw_text, TEXT_LAYOUT, SOURCE_TEXT),
        (raw_2021, LAYOUT_2021, SOURCE_2021),
    ):
        y, o = F.col(layout["fiscal_year"]).isNull(), F.col(layout["org_id"]).isNull()
        parts.append(
            raw.agg(
                F.count_if(y & ~o).alias("no_year"),
                F.count_if(o & ~y).alias("no_agency"),
                F.count_if(y & o).alias("both"),
            ).select(
                F.lit(source).alias("data_source"),
                F.explode(
                    F.array(
                        *[
                            F.struct(F.lit(r).alias("reason"), F.col(r).cast("bigint").alias("n"))
                            for r in ("no_year", "no_agency", "both")
                        ]
                    )
                ).alias("c"),
            )
        )
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("data_source", "c.reason", "c.n")


# Reference SQL (DuckDB) over the raw tables registered under their own names.
def _layout_sql(table: str, layout: dict[str, str], source: str, text_amounts: bool) -> str:
    from erario.functions import sql_clean_text, sql_parse_decimal_comma

    def amount(c: str) -> str:
        return sql_parse_decimal_comma(c) if text_amounts else f"CAST({c} AS DOUBLE)"

    cols = [
        f"CAST({layout['fiscal_year']} AS BIGINT) AS fiscal_year",
        f"CAST({layout['org_id']} AS BIGINT) AS org_id",
        f"{sql_clean_text(layout['org_nombre'])} AS org_nombre",
        f"CAST({layout['ue_id']} AS BIGINT) AS ue_id",
        f"{sql_clean_text(layout['ue_nombre'])} AS ue_nombre",
        f"{sql_clean_text(layout['area_programatica'])} AS area_programatica",
        f"{sql_clean_text(layout['programa'])} AS programa",
        f"{sql_clean_text(layout['tipo_gasto'])} AS tipo_gasto",
        f"{amount(layout['monto_aprobado'])} AS monto_aprobado",
        f"{amount(layout['monto_vigente'])} AS monto_vigente",
        f"{amount(layout['monto_ejecutado'])} AS monto_ejecutado",
        f"'{source}' AS data_source",
        "current_timestamp AS loaded_at",
    ]
    return (
        f"SELECT {', '.join(cols)} FROM {table} "
        f"WHERE {layout['fiscal_year']} IS NOT NULL AND {layout['org_id']} IS NOT NULL"
    )


STAGE_CREDITS_INT_SQL = _layout_sql("credit_lines_int", INT_LAYOUT, SOURCE_INT, False)
STAGE_CREDITS_STR_SQL = _layout_sql("credit_lines_text", TEXT_LAYOUT, SOURCE_TEXT, True)
STAGE_CREDITS_2021_SQL = _layout_sql("credit_lines_2021", LAYOUT_2021, SOURCE_2021, True)
STG_BUDGET_CREDITS_SQL = (
    f"{STAGE_CREDITS_INT_SQL} UNION ALL {STAGE_CREDITS_STR_SQL} UNION ALL {STAGE_CREDITS_2021_SQL}"
)
REQUIRE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{src}' AS data_source, r.reason, CAST(count(t.k) AS BIGINT) AS n "
    f"FROM (VALUES ('no_year'), ('no_agency'), ('both')) r(reason) LEFT JOIN ("
    f"SELECT 1 AS k, CASE WHEN {y} IS NULL AND {o} IS NOT NULL THEN 'no_year' "
    f"WHEN {o} IS NULL AND {y} IS NOT NULL THEN 'no_agency' WHEN {y} IS NULL AND {o} IS NULL THEN 'both' END AS reason "
    f"FROM {tab}) t ON t.reason = r.reason GROUP BY r.reason"
    for tab, y, o, src in (
        ("credit_lines_int", "a_o", "org_id", SOURCE_INT),
        ("credit_lines_text", "a_o", "org_id", SOURCE_TEXT),
        ("credit_lines_2021", "a_o", "organismo_codigo", SOURCE_2021),
    )
)
