"""Stored marts: full rebuilds, the year-partitioned fact and year-partition upserts.

Marts are stored tables under fixed names, which every run replaces by adding
a version (:mod:`erario.plans.versions`). The fact is stored partitioned by
fiscal year and sorted within files by agency and category, so a filter on one
year reads one folder and Parquet statistics skip row groups on agency or
category. An upsert recomputes only the years a batch can change, from the
lines of those years (plus the years just before them, which feed the first
row-over-row values), and replaces only those year partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.operators import changes, marts, naming, quality, recovery, single_source
from erario.plans.models import BudgetModels
from erario.plans.versions import StoredTable, lake_table
from erario.plans.workspace import ensure_checkpoint_dir
from erario.sources.tables import RawTables, read_table

MART_TABLES = ("fct_budget_execution", "dim_incisos", "dim_categories")
FACT_ORDER = ("inciso", "categoria")


def by_year(fact: DataFrame) -> DataFrame:
    """The fact dealt by year for writing; adaptive execution splits years that are too large for a task and joins small ones."""
    return fact.hint("rebalance", "fiscal_year")


def store_fact(fact: DataFrame, table: StoredTable) -> DataFrame:
    """Replace the stored fact, one partition for each year, and return it as stored."""
    return table.read(table.replace(by_year(fact), "fiscal_year", FACT_ORDER))


def store_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Replace several stored tables of one build and return them as stored; a table of the fact's columns is stored by year.

    All are written before the first is replaced, so a run that stops while it
    builds leaves all of them as they were.
    """
    staged = {}
    for name, rows in tables.items():
        table = lake_table(spark, root, name)
        staged[name] = table, table.stage(by_year(rows), "fiscal_year", FACT_ORDER) if "execution_id" in rows.columns else table.stage(rows)
    return {name: table.read(table.publish(version)) for name, (table, version) in staged.items()}


def store_marts(models: BudgetModels, root: str) -> dict[str, DataFrame]:
    """Rebuild the three marts of the raw tables in ``root`` from lines read once, and replace the stored ones."""
    models.keep_line_groups()
    return store_tables(models.raw.spark, root, {name: getattr(models, name) for name in MART_TABLES})


def renamed_series(base: BudgetModels, combined: BudgetModels) -> DataFrame:
    """(agency, category, year) of extraction records whose canonical name a batch changes.

    New credit lines can bring a spelling that sorts first; every extraction
    record of that agency, in any year, is then repaired to the new name.
    """
    old = base.canonical_names.select("inciso", F.col("canonical_name").alias("_old"))
    new = combined.canonical_names.select("inciso", F.col("canonical_name").alias("_new"))
    changed = old.join(new, "inciso", "full").filter(~F.col("_old").eqNullSafe(F.col("_new"))).select("inciso")
    return combined.stg_pdf_extractions.join(changed, "inciso", "left_semi").select("inciso", "categoria", "fiscal_year")


def affected_years(stored: DataFrame, touched: DataFrame) -> DataFrame:
    """Years whose fact rows change when lines of the ``touched`` (agency, category, year) series change.

    The touched years themselves, plus, for every touched series and year,
    the next year that series has: its first line there takes its previous
    values from the touched year. Presence of a series in a year is read
    from the stored fact, which has a row for every (year, agency, category)
    that has lines.
    """
    touched = touched.select("inciso", "categoria", "fiscal_year").distinct()
    present = stored.select("inciso", "categoria", "fiscal_year").unionByName(touched).distinct()
    series = F.struct("inciso", "categoria")
    nxt = present.withColumn("_next", F.lead("fiscal_year").over(Window.partitionBy(series).orderBy("fiscal_year")))
    following = nxt.join(touched.select(series.alias("_s"), F.col("fiscal_year").alias("_y")),
                         (series == F.col("_s")) & (F.col("fiscal_year") == F.col("_y")))
    return (
        touched.select("fiscal_year")
        .unionByName(following.filter(F.col("_next").isNotNull()).select(F.col("_next").alias("fiscal_year")))
        .distinct()
    )


def years_needed(stored: DataFrame, touched: DataFrame, affected: list[int]) -> list[int]:
    """Affected years plus, for every series present in them, the series' previous year."""
    present = (
        stored.select("inciso", "categoria", "fiscal_year")
        .unionByName(touched.select("inciso", "categoria", "fiscal_year"))
        .distinct()
    )
    prev = present.withColumn(
        "_prev", F.lag("fiscal_year").over(Window.partitionBy(F.struct("inciso", "categoria")).orderBy("fiscal_year"))
    )
    extra = prev.filter(F.col("fiscal_year").isin(affected) & F.col("_prev").isNotNull()).select("_prev").distinct()
    return sorted(set(affected) | {r[0] for r in extra.collect()})


def upsert_fact_years(table: StoredTable, base: RawTables, batch: RawTables) -> list[int]:
    """Merge a batch of lines into the stored fact, replacing only the year partitions it affects.

    ``base`` holds the lines the stored fact was built from and ``batch`` the
    new ones. A batch changes the years of its own lines, the years whose
    extraction records it renames (through new canonical names), and the
    next year of each series touched in those years. Those years are
    recomputed from both inputs and replaced; the result equals a full
    rebuild, and rerunning the same batch stores the same rows.
    """
    spark = table.spark
    ensure_checkpoint_dir(spark)
    stored = table.read()
    full = BudgetModels(_union_all(spark, base, batch))
    touched = (
        BudgetModels(batch).int_budget_unified.select("inciso", "categoria", "fiscal_year")
        .unionByName(renamed_series(BudgetModels(base), full))
        .distinct()
        .checkpoint(eager=True)
    )
    affected = sorted(r[0] for r in affected_years(stored, touched).collect())
    if not affected:
        return []
    needed = years_needed(stored, touched, affected)
    combined = BudgetModels(
        RawTables(spark, None, {name: _stack(base, batch, name, needed) for name in _RAW_NAMES})
    )
    # Names are repaired with the canonical names of all credit lines, not only the needed years.
    combined.__dict__["canonical_names"] = full.canonical_names
    table.update(by_year(combined.fct_budget_execution.filter(F.col("fiscal_year").isin(affected))), FACT_ORDER, emptied=tuple(affected))
    return affected


_RAW_NAMES = ("credit_lines_int", "credit_lines_text", "credit_lines_2021", "pdf_extractions")


def _year_col(name: str) -> str:
    return "fiscal_year" if name == "pdf_extractions" else "a_o"


def _year_filter(df: DataFrame, name: str, years: list[int]) -> DataFrame:
    col = F.col(_year_col(name))
    if name == "pdf_extractions":
        # Extraction years are text; rows whose text is not a plain year cannot reach the fact.
        return df.filter(col.try_cast("bigint").isin(years))
    return df.filter(col.isin(years))


def _stack(base: RawTables, batch: RawTables, name: str, years: list[int] | None = None) -> DataFrame:
    """Table ``name`` of both inputs stacked, optionally only the given years (pushed to the scan)."""
    parts = []
    for tables in (base, batch):
        try:
            df = tables.get(name)
        except KeyError:
            continue
        parts.append(df if years is None else _year_filter(df, name, years))
    return reduce(DataFrame.unionByName, parts)


def _union_all(spark: SparkSession, base: RawTables, batch: RawTables) -> RawTables:
    return RawTables(spark, None, {name: _stack(base, batch, name) for name in _RAW_NAMES})


def empty_like(spark: SparkSession, df: DataFrame) -> DataFrame:
    return spark.createDataFrame([], df.schema)


# Jobs.
def materialize_marts_job(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the three marts, replace the stored tables and report each one's row count."""
    stored = store_marts(BudgetModels(RawTables(spark, root)), root)
    counts = [table.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows") for name, table in stored.items()]
    return reduce(DataFrame.unionByName, counts)


def fact_partitioned_write(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored fact, partitioned by year, and report each partition's row count."""
    stored = store_fact(BudgetModels(RawTables(spark, root)).fct_budget_execution, lake_table(spark, root, "fct_budget_execution"))
    return stored.groupBy("fiscal_year").agg(F.count(F.lit(1)).alias("n_rows"))


def split_batch(raw: RawTables) -> tuple[RawTables, RawTables]:
    """The integer lines and extraction records, and the text and 2021 lines as a batch that came later."""
    first = ("credit_lines_int", "pdf_extractions")
    part = lambda own: RawTables(raw.spark, None, {name: raw.get(name) if (name in first) == own else empty_like(raw.spark, raw.get(name)) for name in _RAW_NAMES})
    return part(True), part(False)


def fact_year_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Store the fact of the integer lines and extractions, merge the text and 2021 lines by year, read back."""
    base, batch = split_batch(RawTables(spark, root))
    table = lake_table(spark, root, "fct_budget_execution_by_batch")
    store_fact(BudgetModels(base).fct_budget_execution, table)
    upsert_fact_years(table, base, batch)
    return table.read()


def fact_change_report(spark: SparkSession, root: str) -> DataFrame:
    """Store the fact of the first batch, replace it by that of all lines, and compare the two stored versions."""
    raw, table = RawTables(spark, root), lake_table(spark, root, "fct_budget_execution_by_delivery")
    before = store_fact(BudgetModels(split_batch(raw)[0]).fct_budget_execution, table)
    return changes.fact_changes(before, store_fact(BudgetModels(raw).fct_budget_execution, table))


def fact_by_dimension_ids(spark: SparkSession, root: str) -> DataFrame:
    """Store the fact with category ids together with the category dimension that they are from."""
    models = BudgetModels(RawTables(spark, root)).keep_line_groups()
    categories = models.dim_categories
    tables = {"fact_by_dimension_ids": marts.with_category_ids(models.fct_budget_execution, categories), "categories_by_id": categories}
    return store_tables(spark, root, tables)["fact_by_dimension_ids"]


def agency_name_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Settle one name for each agency; store the names, and the fact rebuilt with them on every line."""
    models = BudgetModels(RawTables(spark, root)).keep_line_groups()
    resolved = naming.resolve_names(
        models.line_groups.select("inciso").distinct(),
        naming.reviewed_names(read_table(spark, root, "agency_name_reviews")),
        naming.frequent_names(models.stg_budget_credits, models.stg_pdf_extractions),
    )
    table = lake_table(spark, root, "agency_names")
    names = table.read(table.replace(naming.name_effect(resolved, models.fct_budget_execution)))
    store_fact(marts.fact_from_unified(naming.with_resolved_names(models.int_budget_unified, names)), lake_table(spark, root, "fct_budget_execution_by_agency_name"))
    return names


def extraction_plausibility_run(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its amounts exceed all that their agency was given that year; stores those records with the official credit."""
    m = BudgetModels(RawTables(spark, root))
    ensure_checkpoint_dir(spark)
    official = single_source.official_credit(m.stg_budget_credits, m.stg_pdf_extractions).checkpoint(eager=True)  # small, and used twice
    checked = recovery.with_official_credit(m.stg_pdf_extractions, official)
    lake_table(spark, root, "implausible_extractions").replace(checked.filter("implausible").drop("implausible"))
    return recovery.document_plausibility(checked)


def extraction_recovery_run(spark: SparkSession, root: str) -> DataFrame:
    """Store and return the extraction records that only a bad agency code kept out, with the code that their agency's name gives."""
    m, table = BudgetModels(RawTables(spark, root)), lake_table(spark, root, "recovered_extractions")
    return table.read(table.replace(recovery.recovered_extractions(m.raw.pdf_extractions, m.stg_budget_credits)))


def check_models(models: BudgetModels, stored: dict[str, DataFrame], root: str) -> DataFrame:
    """Run the eighteen declared checks over the models and their stored marts; store and return the report."""
    views = {name: getattr(models, name) for name in ("stg_budget_credits", "stg_pdf_extractions", "int_budget_unified", "int_budget_enriched")}
    table = lake_table(models.raw.spark, root, "quality_report")
    return table.read(table.replace(quality.quality_report(models.raw.spark, views | stored)))


def quality_report_run(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and store the marts, then check them and the models behind them."""
    models = BudgetModels(RawTables(spark, root))
    return check_models(models, store_marts(models, root), root)


def budget_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The quality run as a build gate: the written report, or a failed run when any check fails."""
    return enforce_quality(quality_report_run(spark, root))


def enforce_quality(report: DataFrame) -> DataFrame:
    """Fail the run when any check failed; returns the report otherwise."""
    failed = report.filter(~F.col("passed")).select("model", "column", "check", "failures").collect()
    if failed:
        raise quality.QualityCheckFailed("; ".join(f"{r.model}.{r.column} {r.check}: {r.failures}" for r in failed))
    return report


# Reference SQL (DuckDB) over the raw tables.
def _sql() -> dict[str, str]:
    from erario.operators.marts import DIM_CATEGORIES_SQL, DIM_INCISOS_SQL, FCT_BUDGET_EXECUTION_SQL as FCT

    s = {
        "fact_partitioned_write": f"SELECT fiscal_year, CAST(count(*) AS BIGINT) AS n_rows FROM ({FCT}) GROUP BY fiscal_year",
        "materialize_marts": (
            f"SELECT 'fct_budget_execution' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM ({FCT}) UNION ALL "
            f"SELECT 'dim_incisos', CAST(count(*) AS BIGINT) FROM ({DIM_INCISOS_SQL}) UNION ALL "
            f"SELECT 'dim_categories', CAST(count(*) AS BIGINT) FROM ({DIM_CATEGORIES_SQL})"
        ),
        "fact_year_upsert": FCT,
    }
    return s


STORAGE_SQL = _sql()
FACT_PARTITIONED_WRITE_SQL = STORAGE_SQL["fact_partitioned_write"]
MATERIALIZE_MARTS_SQL = STORAGE_SQL["materialize_marts"]
FACT_YEAR_UPSERT_SQL = STORAGE_SQL["fact_year_upsert"]
