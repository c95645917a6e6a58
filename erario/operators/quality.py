"""Declared data checks over the built models: not-null, unique and relationship.

Each check returns its number of failures. All not-null checks of one model
share one aggregate (one scan); uniqueness is a grouped count with
map-side combining; the relationship check is an anti-join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    check: str
    parent: str | None = None
    parent_column: str | None = None


# The declared checks, in declaration order.
DECLARED_CHECKS = [
    Check("stg_budget_credits", "fiscal_year", "not_null"),
    Check("stg_budget_credits", "org_id", "not_null"),
    Check("stg_pdf_extractions", "inciso", "not_null"),
    Check("stg_pdf_extractions", "fiscal_year", "not_null"),
    Check("int_budget_unified", "budget_id", "not_null"),
    Check("int_budget_unified", "fiscal_year", "not_null"),
    Check("int_budget_enriched", "budget_id", "not_null"),
    Check("fct_budget_execution", "execution_id", "not_null"),
    Check("fct_budget_execution", "execution_id", "unique"),
    Check("fct_budget_execution", "fiscal_year", "not_null"),
    Check("fct_budget_execution", "inciso", "not_null"),
    Check("fct_budget_execution", "inciso", "relationships", "dim_incisos", "inciso"),
    Check("dim_incisos", "inciso", "not_null"),
    Check("dim_incisos", "inciso", "unique"),
    Check("dim_categories", "categoria", "not_null"),
    Check("dim_categories", "categoria", "unique"),
    Check("dim_categories", "category_id", "not_null"),
    Check("dim_categories", "category_id", "unique"),
]


def not_null_failures(df: DataFrame, columns: list[str]) -> dict[str, DataFrame]:
    """One aggregate counting NULLs of every listed column."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return {c: agg.select(F.col(c).cast("bigint").alias("failures")) for c in columns}


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values that occur more than once."""
    dup = df.filter(F.col(column).isNotNull()).groupBy(column).count().filter(F.col("count") > 1)
    return dup.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))


def relationship_failures(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL value is missing from the parent's key."""
    keys = parent.select(F.col(key).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    missing = child.filter(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_k"), "left_anti")
    return missing.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))


def quality_report(spark: SparkSession, models: dict[str, DataFrame], checks: list[Check] | None = None) -> DataFrame:
    """One row per check: model, column, check, failures and passed."""
    checks = DECLARED_CHECKS if checks is None else checks
    nn: dict[str, dict[str, DataFrame]] = {}
    for model in dict.fromkeys(c.model for c in checks):
        cols = [c.column for c in checks if c.model == model and c.check == "not_null"]
        if cols:
            nn[model] = not_null_failures(models[model], cols)
    parts = []
    for c in checks:
        if c.check == "not_null":
            f = nn[c.model][c.column]
        elif c.check == "unique":
            f = unique_failures(models[c.model], c.column)
        elif c.check == "relationships":
            f = relationship_failures(models[c.model], c.column, models[c.parent], c.parent_column)
        else:
            raise ValueError(f"unknown check {c.check!r}")
        parts.append(f.select(F.lit(c.model).alias("model"), F.lit(c.column).alias("column"), F.lit(c.check).alias("check"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


class QualityCheckFailed(RuntimeError):
    """Raised when a run's declared checks report failures."""


# Reference SQL (DuckDB): the declared checks over the models' reference SQL.
def _sql() -> str:
    from erario.operators.conform import INT_BUDGET_UNIFIED_SQL
    from erario.operators.extraction import STG_PDF_EXTRACTIONS_SQL
    from erario.operators.marts import DIM_CATEGORIES_SQL, DIM_INCISOS_SQL, FCT_BUDGET_EXECUTION_SQL, INT_BUDGET_ENRICHED_SQL
    from erario.operators.staging import STG_BUDGET_CREDITS_SQL

    models = {
        "stg_budget_credits": STG_BUDGET_CREDITS_SQL,
        "stg_pdf_extractions": STG_PDF_EXTRACTIONS_SQL,
        "int_budget_unified": INT_BUDGET_UNIFIED_SQL,
        "int_budget_enriched": INT_BUDGET_ENRICHED_SQL,
        "fct_budget_execution": FCT_BUDGET_EXECUTION_SQL,
        "dim_incisos": DIM_INCISOS_SQL,
        "dim_categories": DIM_CATEGORIES_SQL,
    }
    parts = []
    for c in DECLARED_CHECKS:
        src = models[c.model]
        if c.check == "not_null":
            q = f"SELECT count(*) FROM ({src}) WHERE {c.column} IS NULL"
        elif c.check == "unique":
            q = f"SELECT count(*) FROM (SELECT {c.column} FROM ({src}) WHERE {c.column} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"
        else:
            q = (
                f"SELECT count(*) FROM ({src}) m WHERE m.{c.column} IS NOT NULL AND NOT EXISTS "
                f"(SELECT 1 FROM ({models[c.parent]}) p WHERE p.{c.parent_column} = m.{c.column})"
            )
        parts.append(
            f"SELECT '{c.model}' AS model, '{c.column}' AS \"column\", '{c.check}' AS \"check\", "
            f"CAST(({q}) AS BIGINT) AS failures, ({q}) = 0 AS passed"
        )
    return " UNION ALL ".join(parts)


BUDGET_QUALITY_REPORT_SQL = _sql()
