"""Conforming staged credit lines and extraction records into one budget-line shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions import surrogate_key

UNIFIED_COLUMNS = [
    "budget_id",
    "fiscal_year",
    "inciso",
    "denominacion_inciso",
    "categoria",
    "credito_vigente",
    "ejecucion",
    "data_source",
]
# Shortest agency name accepted as canonical is one longer than this.
CANONICAL_MIN_EXCLUSIVE = 3


def canonical_names(stg_credits: DataFrame) -> DataFrame:
    """One name per agency code: the smallest (code-point order) credits name longer than 3 characters.

    Distinct (agency, name) pairs are found first with a hash aggregate that
    combines map-side, so the text minimum only sees a few spellings per
    agency and a dominant agency never concentrates work in one task.
    """
    pairs = (
        stg_credits.filter(F.length("org_nombre") > CANONICAL_MIN_EXCLUSIVE)
        .select(F.col("org_id").alias("inciso"), "org_nombre")
        .distinct()
    )
    return pairs.groupBy("inciso").agg(F.min("org_nombre").alias("canonical_name"))


def repair_names(stg_pdf: DataFrame, canonical: DataFrame) -> DataFrame:
    """Extraction records with the canonical credits name where their agency has one.

    ``canonical`` has one row per agency code; adaptive execution turns this
    join into a broadcast once the aggregate's measured size is known.
    """
    return stg_pdf.join(canonical, "inciso", "left").select(
        "inciso",
        F.coalesce("canonical_name", "denominacion_inciso").alias("denominacion_inciso"),
        "categoria",
        "monto",
        "fiscal_year",
        "pdf_source_file",
        "data_source",
    )


def conform_credits(stg_credits: DataFrame) -> DataFrame:
    """Credit lines in the common shape; missing execution counts as 0, missing credit stays NULL."""
    return stg_credits.select(
        "fiscal_year",
        F.col("org_id").alias("inciso"),
        F.col("org_nombre").alias("denominacion_inciso"),
        F.col("tipo_gasto").alias("categoria"),
        F.col("monto_vigente").alias("credito_vigente"),
        F.coalesce(F.col("monto_ejecutado"), F.lit(0.0)).alias("ejecucion"),
        "data_source",
    )


def conform_pdf(repaired: DataFrame) -> DataFrame:
    """Repaired extraction records in the common shape: amount as credit, execution 0."""
    return repaired.select(
        "fiscal_year",
        "inciso",
        "denominacion_inciso",
        "categoria",
        F.col("monto").alias("credito_vigente"),
        F.lit(0.0).alias("ejecucion"),
        "data_source",
    )


def line_group_id() -> Column:
    """``budget_id`` of a budget line: a digest of its agency, year, category and source."""
    return surrogate_key("inciso", "fiscal_year", "categoria", "data_source")


def int_budget_unified(credits: DataFrame, pdf: DataFrame) -> DataFrame:
    """Conformed credits and extraction records stacked, no de-duplication, with ``budget_id``."""
    stacked = credits.unionByName(pdf)
    return stacked.select(line_group_id().alias("budget_id"), *stacked.columns)


# Reference SQL (DuckDB) over the raw tables, built on the staging SQL.
def _sql():
    from erario.functions import sql_surrogate_key
    from erario.operators.extraction import STG_PDF_EXTRACTIONS_SQL
    from erario.operators.staging import STG_BUDGET_CREDITS_SQL

    canonical = (
        f"SELECT org_id AS inciso, min(org_nombre) AS canonical_name FROM ({STG_BUDGET_CREDITS_SQL}) "
        f"WHERE length(org_nombre) > {CANONICAL_MIN_EXCLUSIVE} GROUP BY org_id"
    )
    repaired = (
        "SELECT p.inciso, coalesce(c.canonical_name, p.denominacion_inciso) AS denominacion_inciso, p.categoria, "
        f"p.monto, p.fiscal_year, p.pdf_source_file, p.data_source FROM ({STG_PDF_EXTRACTIONS_SQL}) p "
        f"LEFT JOIN ({canonical}) c ON p.inciso = c.inciso"
    )
    credits = (
        "SELECT fiscal_year, org_id AS inciso, org_nombre AS denominacion_inciso, tipo_gasto AS categoria, "
        "monto_vigente AS credito_vigente, coalesce(monto_ejecutado, 0.0) AS ejecucion, data_source "
        f"FROM ({STG_BUDGET_CREDITS_SQL})"
    )
    pdf = (
        "SELECT fiscal_year, inciso, denominacion_inciso, categoria, monto AS credito_vigente, "
        f"0.0 AS ejecucion, data_source FROM ({repaired})"
    )
    key = sql_surrogate_key("inciso", "fiscal_year", "categoria", "data_source")
    unified = f"SELECT {key} AS budget_id, * FROM ({credits} UNION ALL {pdf})"
    return canonical, repaired, credits, pdf, unified


CANONICAL_NAMES_SQL, REPAIR_NAMES_SQL, CONFORM_CREDITS_SQL, CONFORM_PDF_SQL, INT_BUDGET_UNIFIED_SQL = _sql()
