"""Jobs of the budget star schema: staging, conforming, marts, reports and audits.

Each job takes a session and the folder holding the raw tables and returns a
lazy DataFrame. Only the jobs that keep a quarantine write a table first.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from erario.operators import audits, extraction, reports, single_source, staging
from erario.plans.models import BudgetModels, models_from_dir
from erario.plans.workspace import run_dir, save_parquet
from erario.sources.tables import RawTables


def _m(spark: SparkSession, root: str) -> BudgetModels:
    return models_from_dir(spark, root)


# Staging of credit lines.
def stage_credits_int(spark: SparkSession, root: str) -> DataFrame:
    """2011-2019 integer-amount lines, typed, trimmed and tagged."""
    return staging.stage_credits_int(RawTables(spark, root).credit_lines_int)


def stage_credits_str(spark: SparkSession, root: str) -> DataFrame:
    """2020 and summary lines with decimal-comma amounts parsed."""
    return staging.stage_credits_str(RawTables(spark, root).credit_lines_text)


def stage_credits_2021(spark: SparkSession, root: str) -> DataFrame:
    """2021 lines from their own column names."""
    return staging.stage_credits_2021(RawTables(spark, root).credit_lines_2021)


def require_keys(spark: SparkSession, root: str) -> DataFrame:
    """Lines each layout drops for a missing year or agency code."""
    r = RawTables(spark, root)
    return staging.require_keys(r.credit_lines_int, r.credit_lines_text, r.credit_lines_2021)


def stg_budget_credits(spark: SparkSession, root: str) -> DataFrame:
    """All staged credit lines, duplicates kept."""
    return _m(spark, root).stg_budget_credits


# Extraction records.
def validate_extractions(spark: SparkSession, root: str) -> DataFrame:
    """Raw extraction records passing the format gate, as text; writes the others to a quarantine table with the failed field."""
    raw = RawTables(spark, root).pdf_extractions
    save_parquet(extraction.gate_rejections(raw), os.path.join(run_dir(spark, "extraction_gate"), "quarantine"))
    return extraction.validate_extractions(raw)


def stage_pdf(spark: SparkSession, root: str) -> DataFrame:
    """Gated extraction records typed, trimmed and tagged."""
    return extraction.stage_pdf(RawTables(spark, root).pdf_extractions)


def pdf_valid_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Typed extraction records inside the valid code, year and amount ranges."""
    return extraction.pdf_valid_ranges(extraction.stage_pdf(RawTables(spark, root).pdf_extractions))


def pdf_junk_names(spark: SparkSession, root: str) -> DataFrame:
    """Range-checked records cleared of short and equipment names."""
    return _m(spark, root).stg_pdf_extractions


def stg_pdf_extractions(spark: SparkSession, root: str) -> DataFrame:
    """The staged extraction records."""
    return _m(spark, root).stg_pdf_extractions


def extraction_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantine table: extraction records that are not staged, with the first rule each fails."""
    path = os.path.join(run_dir(spark, "extraction_rejections"), "quarantine")
    return spark.read.parquet(save_parquet(extraction.extraction_rejections(RawTables(spark, root).pdf_extractions), path))


# Conforming and the star schema.
def canonical_names(spark: SparkSession, root: str) -> DataFrame:
    """One canonical credits name per agency code."""
    return _m(spark, root).canonical_names


def repair_names(spark: SparkSession, root: str) -> DataFrame:
    """Staged extraction records with canonical agency names."""
    return _m(spark, root).repaired_pdf


def conform_credits(spark: SparkSession, root: str) -> DataFrame:
    """Credit lines in the common budget shape."""
    return _m(spark, root).conformed_credits


def conform_pdf(spark: SparkSession, root: str) -> DataFrame:
    """Extraction records in the common budget shape."""
    return _m(spark, root).conformed_pdf


def int_budget_unified(spark: SparkSession, root: str) -> DataFrame:
    """All budget lines of both sources with their line-group id."""
    return _m(spark, root).int_budget_unified


def previous_values(spark: SparkSession, root: str) -> DataFrame:
    """Budget lines with the previous line's credit and execution in their series."""
    return _m(spark, root).previous_values


def int_budget_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Budget lines with row-over-row change and execution rate."""
    return _m(spark, root).int_budget_enriched


def fct_budget_execution(spark: SparkSession, root: str) -> DataFrame:
    """The execution fact by year, agency, name and category."""
    return _m(spark, root).fct_budget_execution


def dim_incisos(spark: SparkSession, root: str) -> DataFrame:
    """The agency dimension, ordered by code."""
    return _m(spark, root).dim_incisos.orderBy("inciso")


def dim_categories(spark: SparkSession, root: str) -> DataFrame:
    """The category dimension, ordered by category."""
    return _m(spark, root).dim_categories.orderBy("categoria")


# Reports over the fact.
def fact_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of the fact."""
    return reports.fact_summary(_m(spark, root).fct_budget_execution)


def yearly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Credit and execution per year."""
    return reports.yearly_totals(_m(spark, root).fct_budget_execution)


def agency_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total budget per agency code and name."""
    return reports.agency_totals(_m(spark, root).fct_budget_execution)


def agency_totals_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Total budget per agency name and year, ranked."""
    return reports.agency_totals_by_year(_m(spark, root).fct_budget_execution)


def top_agencies(spark: SparkSession, root: str) -> DataFrame:
    """The ten agencies with the largest total budget."""
    return reports.top_agencies(_m(spark, root).fct_budget_execution)


def fact_preview(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most recent, largest fact rows."""
    return reports.fact_preview(_m(spark, root).fct_budget_execution)


def latest_year(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of the latest year."""
    return reports.latest_year(_m(spark, root).fct_budget_execution)


def agency_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-agency spending features."""
    return reports.agency_features(_m(spark, root).fct_budget_execution)


def category_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Share of each category in its year's credit."""
    return reports.category_share_by_year(_m(spark, root).fct_budget_execution)


def agency_rank_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The five largest agencies of each year."""
    return reports.agency_rank_by_year(_m(spark, root).fct_budget_execution)


def annual_change_by_agency(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change of each agency's total credit."""
    return reports.annual_change_by_agency(_m(spark, root).fct_budget_execution)


# Audits over lines.
def execution_gap_by_agency(spark: SparkSession, root: str) -> DataFrame:
    """Unspent credit and weighted execution rate per agency and year."""
    return audits.execution_gap_by_agency(_m(spark, root).int_budget_unified)


def unit_budget_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals per executing unit and year."""
    return audits.unit_budget_totals(_m(spark, root).stg_budget_credits)


def programme_area_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals per programme area and year."""
    return audits.programme_area_totals(_m(spark, root).stg_budget_credits)


def name_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Agencies with several spellings in the credit lines."""
    m = _m(spark, root)
    return audits.name_spelling_variants(m.stg_budget_credits, m.canonical_names)


def duplicate_credit_lines(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeats and restated lines per layout."""
    return audits.duplicate_credit_lines(_m(spark, root).stg_budget_credits)


def source_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Agency-years present in both credit files and extractions."""
    return audits.source_overlap(_m(spark, root).int_budget_unified)


def distinct_lines_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct budget lines per year."""
    return audits.distinct_lines_approx(_m(spark, root).stg_budget_credits)


def execution_rate_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate execution-rate quantiles per year."""
    return audits.execution_rate_quantiles(_m(spark, root).int_budget_unified)


def amount_parse_audit(spark: SparkSession, root: str) -> DataFrame:
    """Missing and unparseable text amounts per layout, column and year."""
    r = RawTables(spark, root)
    return audits.amount_parse_audit(r.credit_lines_text, r.credit_lines_2021)


def category_execution_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Credit-weighted execution per spending category and year."""
    return audits.category_execution_by_year(_m(spark, root).int_budget_unified)


def agency_source_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Years each agency is covered by credit files, by extraction records, and by both."""
    return audits.agency_source_coverage(_m(spark, root).int_budget_unified)


def deduplicated_budget_series(spark: SparkSession, root: str) -> DataFrame:
    """Each agency's yearly budget with every line counted once, beside the total that counts all."""
    m = _m(spark, root)
    return single_source.deduplicated_budget_series(m.stg_budget_credits, m.stg_pdf_extractions)


def programme_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """What each programme adds to its agency's yearly change of credit: begun, ended or continued."""
    return single_source.programme_change_drivers(_m(spark, root).stg_budget_credits)


def data_coverage_by_year(spark: SparkSession, root: str) -> DataFrame:
    """For which years and sources credit and execution amounts really exist."""
    m = _m(spark, root)
    return audits.data_coverage_by_year(m.stg_budget_credits, m.stg_pdf_extractions)
