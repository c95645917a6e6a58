"""One name for each agency, from reviews first and else from the most frequent spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions import clean_text
from erario.operators.conform import CANONICAL_MIN_EXCLUSIVE


def reviewed_names(reviews: DataFrame) -> DataFrame:
    """Per agency with an approved, non-blank review: the name of the latest one, outer white space removed.

    Reviews of one meeting share their time; the largest review_id of them is the latest.
    """
    name = clean_text("nombre")
    counting = reviews.filter(F.col("approved") & (name != ""))
    return counting.groupBy("inciso").agg(F.max_by(name, F.struct("reviewed_at", "review_id")).alias("reviewed_name"))


def frequent_names(stg_credits: DataFrame, stg_pdf: DataFrame) -> DataFrame:
    """Per agency: its most frequent name of more than three characters in either source, the smallest of several.

    Spellings are counted before the names of an agency meet, so a large agency is no large group.
    """
    names = stg_credits.select(F.col("org_id").alias("inciso"), F.col("org_nombre").alias("name")).unionByName(
        stg_pdf.select("inciso", F.col("denominacion_inciso").alias("name"))
    )
    votes = names.filter(F.length("name") > CANONICAL_MIN_EXCLUSIVE).groupBy("inciso", "name").agg(F.count(F.lit(1)).alias("n"))
    return votes.groupBy("inciso").agg(F.min(F.struct(-F.col("n"), "name"))["name"].alias("frequent_name"))


def resolve_names(agencies: DataFrame, reviewed: DataFrame, frequent: DataFrame) -> DataFrame:
    """Per row of ``agencies`` (inciso): its name, NULL if it has none, and whether a review settled it."""
    return agencies.join(reviewed, "inciso", "left").join(frequent, "inciso", "left").select(
        "inciso",
        F.coalesce("reviewed_name", "frequent_name").alias("denominacion_inciso"),
        F.col("reviewed_name").isNotNull().alias("reviewed"),
    )


def with_resolved_names(unified: DataFrame, names: DataFrame) -> DataFrame:
    """Budget lines of every source under the resolved name of their agency."""
    return unified.drop("denominacion_inciso").join(names.select("inciso", "denominacion_inciso"), "inciso").select(unified.columns)


def name_effect(names: DataFrame, fact: DataFrame) -> DataFrame:
    """``names`` with each agency's fact rows, and those that remain once all its lines carry one name."""
    pairs = fact.groupBy("inciso", "fiscal_year", "categoria").agg(F.count(F.lit(1)).alias("n"))
    counts = pairs.groupBy("inciso").agg(F.sum("n").alias("fact_rows"), F.count(F.lit(1)).alias("fact_rows_resolved"))
    return names.join(counts, "inciso", "left").select("inciso", "denominacion_inciso", "reviewed", "fact_rows", "fact_rows_resolved")


def _sql() -> str:
    from erario.functions import sql_clean_text
    from erario.operators.extraction import STG_PDF_EXTRACTIONS_SQL
    from erario.operators.marts import FCT_BUDGET_EXECUTION_SQL
    from erario.operators.staging import STG_BUDGET_CREDITS_SQL

    name = sql_clean_text("nombre")
    votes = (
        f"SELECT inciso, name, count(*) AS n FROM (SELECT org_id AS inciso, org_nombre AS name FROM ({STG_BUDGET_CREDITS_SQL}) "
        f"UNION ALL SELECT inciso, denominacion_inciso FROM ({STG_PDF_EXTRACTIONS_SQL})) WHERE length(name) > {CANONICAL_MIN_EXCLUSIVE} GROUP BY ALL"
    )
    return (
        f"WITH f AS ({FCT_BUDGET_EXECUTION_SQL}), r AS (SELECT inciso, {name} AS name FROM agency_name_reviews WHERE approved AND {name} <> '' "
        "QUALIFY row_number() OVER (PARTITION BY inciso ORDER BY reviewed_at DESC, review_id DESC) = 1), "
        f"v AS (SELECT inciso, name FROM ({votes}) QUALIFY row_number() OVER (PARTITION BY inciso ORDER BY n DESC, name) = 1), "
        "a AS (SELECT inciso, CAST(count(*) AS BIGINT) AS fact_rows, CAST(count(DISTINCT (fiscal_year, categoria)) AS BIGINT) AS fact_rows_resolved FROM f GROUP BY inciso) "
        "SELECT a.inciso, coalesce(r.name, v.name) AS denominacion_inciso, r.name IS NOT NULL AS reviewed, fact_rows, fact_rows_resolved "
        "FROM a LEFT JOIN r USING (inciso) LEFT JOIN v USING (inciso)"
    )


# Reference SQL (DuckDB) over the raw tables and the reviews.
AGENCY_NAME_RESOLUTION_SQL = _sql()
