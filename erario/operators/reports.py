"""Reports over the execution fact: totals, rankings, shares, changes and previews.

The fact has one row per (year, agency, name, category), so these run on a
table whose size follows the number of agencies, categories and years, not
the number of budget lines. Ordering happens only where it is the result
(top-k reports and the yearly series).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.functions import total, round_half_away, truncate_label

FACT_PREVIEW_ROWS = 20
TOP_AGENCIES = 10
LABEL_WIDTH = 30
TOP_PER_YEAR = 5


def fact_summary(fact: DataFrame) -> DataFrame:
    """One row: size, distinct years, agencies and categories, year range, total budget and spending."""
    return fact.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("fiscal_year").alias("distinct_years"),
        F.count_distinct("inciso").alias("distinct_incisos"),
        F.count_distinct("categoria").alias("distinct_categorias"),
        F.min("fiscal_year").alias("min_year"),
        F.max("fiscal_year").alias("max_year"),
        total("total_credito_vigente").alias("total_budget"),
        total("total_ejecucion").alias("total_ejecucion"),
    )


def yearly_totals(fact: DataFrame) -> DataFrame:
    """Credit and execution per fiscal year, in year order (the yearly chart series)."""
    return (
        fact.groupBy("fiscal_year")
        .agg(total("total_credito_vigente").alias("credito"), total("total_ejecucion").alias("ejecucion"))
        .orderBy("fiscal_year")
    )


def agency_totals(fact: DataFrame) -> DataFrame:
    """Total budget per agency code and name over all years; spellings stay apart."""
    return fact.groupBy("inciso", "denominacion_inciso").agg(total("total_credito_vigente").alias("total_budget"))


def agency_totals_by_year(fact: DataFrame) -> DataFrame:
    """Total budget per agency name within each year, with its rank (NULL totals last)."""
    totals = fact.groupBy("fiscal_year", "denominacion_inciso").agg(
        total("total_credito_vigente").alias("total_budget")
    )
    w = Window.partitionBy("fiscal_year").orderBy(F.col("total_budget").desc_nulls_last())
    return totals.withColumn("rank_in_year", F.rank().over(w).cast("bigint"))


def top_agencies(fact: DataFrame, n: int = TOP_AGENCIES) -> DataFrame:
    """The ``n`` agencies with the largest total budget, with chart labels and billions."""
    top = agency_totals(fact).orderBy(
        F.col("total_budget").desc_nulls_last(), F.col("inciso").asc_nulls_first(), F.col("denominacion_inciso").asc_nulls_first()
    ).limit(n)
    w = Window.orderBy(
        F.col("total_budget").desc_nulls_last(), F.col("inciso").asc_nulls_first(), F.col("denominacion_inciso").asc_nulls_first()
    )
    return top.select(
        F.row_number().over(w).cast("bigint").alias("position"),
        "inciso",
        "denominacion_inciso",
        "total_budget",
        truncate_label(F.col("inciso"), F.col("denominacion_inciso"), LABEL_WIDTH, " - ").alias("label"),
        (F.col("total_budget") / F.lit(1e9)).alias("total_billions"),
    )


def fact_preview(fact: DataFrame, n: int = FACT_PREVIEW_ROWS) -> DataFrame:
    """The ``n`` most recent, largest fact rows with their position."""
    order = [
        F.col("fiscal_year").desc_nulls_last(),
        F.col("total_credito_vigente").desc_nulls_last(),
        F.col("inciso").asc_nulls_first(),
        F.col("denominacion_inciso").asc_nulls_first(),
        F.col("categoria").asc_nulls_first(),
    ]
    top = fact.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"), *fact.columns)


def latest_year(fact: DataFrame) -> DataFrame:
    """Fact rows of the largest fiscal year of the whole table (not per agency)."""
    latest = fact.agg(F.max("fiscal_year").alias("_latest"))
    # A one-row aggregate: broadcasting it is bounded by construction.
    return fact.join(F.broadcast(latest), F.col("fiscal_year") == F.col("_latest")).drop("_latest")


def agency_features(fact: DataFrame) -> DataFrame:
    """Per-agency spending features for clustering (names ignored)."""
    return (
        fact.filter(F.col("total_credito_vigente").isNotNull())
        .groupBy("inciso")
        .agg(
            F.avg("total_credito_vigente").alias("avg_budget"),
            F.avg("total_ejecucion").alias("avg_execution"),
            F.avg(F.coalesce(F.col("avg_execution_rate_pct"), F.lit(0.0))).alias("avg_exec_rate"),
            F.avg(F.coalesce(F.col("avg_credito_yoy_pct_change"), F.lit(0.0))).alias("avg_yoy_change"),
            F.count_distinct("fiscal_year").alias("years_active"),
        )
    )


def category_share_by_year(fact: DataFrame) -> DataFrame:
    """Share of each spending category in its year's total credit."""
    per_cat = fact.groupBy("fiscal_year", "categoria").agg(
        total("total_credito_vigente").alias("_c")
    )
    year_total = F.sum("_c").over(Window.partitionBy("fiscal_year"))
    out = per_cat.select("fiscal_year", "categoria", "_c", year_total.alias("_y"))
    credito, year_credito = F.col("_c").cast("double"), F.col("_y").cast("double")
    return out.select(
        "fiscal_year",
        "categoria",
        credito.alias("credito"),
        year_credito.alias("year_credito"),
        F.when(year_credito != 0, credito / year_credito).alias("share"),
    )


def agency_rank_by_year(fact: DataFrame, k: int = TOP_PER_YEAR) -> DataFrame:
    """The ``k`` largest agencies of each year by code (names merged); ties may add rows."""
    totals = (
        fact.groupBy("fiscal_year", "inciso")
        .agg(total("total_credito_vigente").alias("total"))
        .filter(F.col("total").isNotNull())
    )
    w = Window.partitionBy("fiscal_year").orderBy(F.col("total").desc())
    return totals.withColumn("rank", F.rank().over(w).cast("bigint")).filter(F.col("rank") <= k)


def annual_change_by_agency(fact: DataFrame) -> DataFrame:
    """Each agency's total against the immediately preceding calendar year (gaps give NULL)."""
    totals = fact.groupBy("inciso", "fiscal_year").agg(total("total_credito_vigente").alias("total"))
    w = Window.partitionBy("inciso").orderBy("fiscal_year")
    prev_year, prev_total = F.lag("fiscal_year").over(w), F.lag("total").over(w)
    step = totals.select(
        "inciso",
        "fiscal_year",
        "total",
        F.when(prev_year == F.col("fiscal_year") - 1, prev_total).alias("prev_total"),
    )
    t, p = F.col("total"), F.col("prev_total")
    return step.withColumn("pct_change", F.when((p > 0) & t.isNotNull(), round_half_away((t - p) / p * F.lit(100.0))))


# Reference SQL (DuckDB) over the raw tables, built on the fact's SQL.
def _sql() -> dict[str, str]:
    from erario.functions import sql_pct_of
    from erario.operators.marts import FCT_BUDGET_EXECUTION_SQL as FCT

    def pct(num, den):
        return sql_pct_of(num, den)

    s = {}
    s["fact_summary"] = (
        "SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count(DISTINCT fiscal_year) AS BIGINT) AS distinct_years, "
        "CAST(count(DISTINCT inciso) AS BIGINT) AS distinct_incisos, CAST(count(DISTINCT categoria) AS BIGINT) AS distinct_categorias, "
        f"min(fiscal_year) AS min_year, max(fiscal_year) AS max_year, sum(total_credito_vigente) AS total_budget, "
        f"sum(total_ejecucion) AS total_ejecucion FROM ({FCT})"
    )
    s["yearly_totals"] = (
        f"SELECT fiscal_year, sum(total_credito_vigente) AS credito, sum(total_ejecucion) AS ejecucion "
        f"FROM ({FCT}) GROUP BY fiscal_year ORDER BY fiscal_year"
    )
    s["agency_totals"] = (
        f"SELECT inciso, denominacion_inciso, sum(total_credito_vigente) AS total_budget "
        f"FROM ({FCT}) GROUP BY inciso, denominacion_inciso"
    )
    s["agency_totals_by_year"] = (
        "SELECT *, CAST(rank() OVER (PARTITION BY fiscal_year ORDER BY total_budget DESC NULLS LAST) AS BIGINT) AS rank_in_year "
        f"FROM (SELECT fiscal_year, denominacion_inciso, sum(total_credito_vigente) AS total_budget "
        f"FROM ({FCT}) GROUP BY fiscal_year, denominacion_inciso)"
    )
    order = "total_budget DESC NULLS LAST, inciso ASC NULLS FIRST, denominacion_inciso ASC NULLS FIRST"
    s["top_agencies"] = (
        f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS position, inciso, denominacion_inciso, total_budget, "
        f"CAST(inciso AS VARCHAR) || ' - ' || coalesce(substring(denominacion_inciso, 1, {LABEL_WIDTH}), 'None') AS label, "
        f"total_budget / 1e9 AS total_billions FROM ({s['agency_totals']}) ORDER BY {order} LIMIT {TOP_AGENCIES}"
    )
    porder = (
        "fiscal_year DESC NULLS LAST, total_credito_vigente DESC NULLS LAST, inciso ASC NULLS FIRST, "
        "denominacion_inciso ASC NULLS FIRST, categoria ASC NULLS FIRST"
    )
    s["fact_preview"] = (
        f"SELECT CAST(row_number() OVER (ORDER BY {porder}) AS BIGINT) AS position, * FROM ({FCT}) "
        f"ORDER BY {porder} LIMIT {FACT_PREVIEW_ROWS}"
    )
    s["latest_year"] = f"SELECT * FROM ({FCT}) WHERE fiscal_year = (SELECT max(fiscal_year) FROM ({FCT}))"
    s["agency_features"] = (
        f"SELECT inciso, avg(total_credito_vigente) AS avg_budget, avg(total_ejecucion) AS avg_execution, "
        f"avg(coalesce(avg_execution_rate_pct, 0.0)) AS avg_exec_rate, "
        f"avg(coalesce(avg_credito_yoy_pct_change, 0.0)) AS avg_yoy_change, "
        f"CAST(count(DISTINCT fiscal_year) AS BIGINT) AS years_active FROM ({FCT}) "
        "WHERE total_credito_vigente IS NOT NULL GROUP BY inciso"
    )
    s["category_share_by_year"] = (
        "SELECT fiscal_year, categoria, CAST(c AS DOUBLE) AS credito, CAST(y AS DOUBLE) AS year_credito, "
        "CASE WHEN CAST(y AS DOUBLE) <> 0 THEN CAST(c AS DOUBLE) / CAST(y AS DOUBLE) END AS share FROM ("
        "SELECT *, sum(c) OVER (PARTITION BY fiscal_year) AS y FROM ("
        "SELECT fiscal_year, categoria, sum(CAST(total_credito_vigente AS DECIMAL(38,6))) AS c "
        f"FROM ({FCT}) GROUP BY fiscal_year, categoria))"
    )
    s["agency_rank_by_year"] = (
        "SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY fiscal_year ORDER BY total DESC) AS BIGINT) AS rank FROM ("
        f"SELECT fiscal_year, inciso, sum(total_credito_vigente) AS total FROM ({FCT}) "
        f"GROUP BY fiscal_year, inciso) WHERE total IS NOT NULL) WHERE rank <= {TOP_PER_YEAR}"
    )
    s["annual_change_by_agency"] = (
        "SELECT a.inciso, a.fiscal_year, a.total, b.total AS prev_total, "
        f"CASE WHEN b.total > 0 AND a.total IS NOT NULL THEN {pct('a.total - b.total', 'b.total')} END AS pct_change FROM ("
        f"SELECT inciso, fiscal_year, sum(total_credito_vigente) AS total FROM ({FCT}) GROUP BY inciso, fiscal_year) a "
        f"LEFT JOIN (SELECT inciso, fiscal_year, sum(total_credito_vigente) AS total FROM ({FCT}) "
        "GROUP BY inciso, fiscal_year) b ON a.inciso = b.inciso AND b.fiscal_year = a.fiscal_year - 1"
    )
    return s


REPORT_SQL = _sql()
FACT_SUMMARY_SQL = REPORT_SQL["fact_summary"]
YEARLY_TOTALS_SQL = REPORT_SQL["yearly_totals"]
AGENCY_TOTALS_SQL = REPORT_SQL["agency_totals"]
AGENCY_TOTALS_BY_YEAR_SQL = REPORT_SQL["agency_totals_by_year"]
TOP_AGENCIES_SQL = REPORT_SQL["top_agencies"]
FACT_PREVIEW_SQL = REPORT_SQL["fact_preview"]
LATEST_YEAR_SQL = REPORT_SQL["latest_year"]
AGENCY_FEATURES_SQL = REPORT_SQL["agency_features"]
CATEGORY_SHARE_BY_YEAR_SQL = REPORT_SQL["category_share_by_year"]
AGENCY_RANK_BY_YEAR_SQL = REPORT_SQL["agency_rank_by_year"]
ANNUAL_CHANGE_BY_AGENCY_SQL = REPORT_SQL["annual_change_by_agency"]
