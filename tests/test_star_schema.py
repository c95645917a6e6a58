"""The star-schema jobs against their reference SQL on small and irregular tables."""

from __future__ import annotations

import pytest

from erario.operators import audits, conform, extraction, marts, reports, single_source, staging
from erario.plans import star
from tests.helpers import assert_matches_sql

STAMPED = ("loaded_at",)

CASES = [
    (star.stage_credits_int, staging.STAGE_CREDITS_INT_SQL, STAMPED),
    (star.stage_credits_str, staging.STAGE_CREDITS_STR_SQL, STAMPED),
    (star.stage_credits_2021, staging.STAGE_CREDITS_2021_SQL, STAMPED),
    (star.stg_budget_credits, staging.STG_BUDGET_CREDITS_SQL, STAMPED),
    (star.require_keys, staging.REQUIRE_KEYS_SQL, ()),
    (star.validate_extractions, extraction.VALIDATE_EXTRACTIONS_SQL, ()),
    (star.stage_pdf, extraction.STAGE_PDF_SQL, STAMPED),
    (star.pdf_valid_ranges, extraction.PDF_VALID_RANGES_SQL, STAMPED),
    (star.pdf_junk_names, extraction.PDF_JUNK_NAMES_SQL, STAMPED),
    (star.stg_pdf_extractions, extraction.STG_PDF_EXTRACTIONS_SQL, STAMPED),
    (star.extraction_rejections, extraction.EXTRACTION_REJECTIONS_SQL, ()),
    (star.canonical_names, conform.CANONICAL_NAMES_SQL, ()),
    (star.repair_names, conform.REPAIR_NAMES_SQL, ()),
    (star.conform_credits, conform.CONFORM_CREDITS_SQL, ()),
    (star.conform_pdf, conform.CONFORM_PDF_SQL, ()),
    (star.int_budget_unified, conform.INT_BUDGET_UNIFIED_SQL, ()),
    (star.previous_values, marts.PREVIOUS_VALUES_SQL, ()),
    (star.int_budget_enriched, marts.INT_BUDGET_ENRICHED_SQL, ()),
    (star.fct_budget_execution, marts.FCT_BUDGET_EXECUTION_SQL, ()),
    (star.dim_incisos, marts.DIM_INCISOS_SQL, ()),
    (star.dim_categories, marts.DIM_CATEGORIES_SQL, ()),
    (star.fact_summary, reports.FACT_SUMMARY_SQL, ()),
    (star.yearly_totals, reports.YEARLY_TOTALS_SQL, ()),
    (star.agency_totals, reports.AGENCY_TOTALS_SQL, ()),
    (star.agency_totals_by_year, reports.AGENCY_TOTALS_BY_YEAR_SQL, ()),
    (star.top_agencies, reports.TOP_AGENCIES_SQL, ()),
    (star.fact_preview, reports.FACT_PREVIEW_SQL, ()),
    (star.latest_year, reports.LATEST_YEAR_SQL, ()),
    (star.agency_features, reports.AGENCY_FEATURES_SQL, ()),
    (star.category_share_by_year, reports.CATEGORY_SHARE_BY_YEAR_SQL, ()),
    (star.agency_rank_by_year, reports.AGENCY_RANK_BY_YEAR_SQL, ()),
    (star.annual_change_by_agency, reports.ANNUAL_CHANGE_BY_AGENCY_SQL, ()),
    (star.execution_gap_by_agency, audits.EXECUTION_GAP_BY_AGENCY_SQL, ()),
    (star.unit_budget_totals, audits.UNIT_BUDGET_TOTALS_SQL, ()),
    (star.programme_area_totals, audits.PROGRAMME_AREA_TOTALS_SQL, ()),
    (star.name_spelling_variants, audits.NAME_SPELLING_VARIANTS_SQL, ()),
    (star.duplicate_credit_lines, audits.DUPLICATE_CREDIT_LINES_SQL, ()),
    (star.source_overlap, audits.SOURCE_OVERLAP_SQL, ()),
    (star.amount_parse_audit, audits.AMOUNT_PARSE_AUDIT_SQL, ()),
    (star.category_execution_by_year, audits.CATEGORY_EXECUTION_BY_YEAR_SQL, ()),
    (star.agency_source_coverage, audits.AGENCY_SOURCE_COVERAGE_SQL, ()),
    (star.data_coverage_by_year, audits.DATA_COVERAGE_BY_YEAR_SQL, ()),
    (star.programme_change_drivers, single_source.PROGRAMME_CHANGE_DRIVERS_SQL, ()),
]


@pytest.mark.parametrize("job,sql,drop", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_reference_sql(spark, sf_small, sf_odd, job, sql, drop, which):
    root = sf_small if which == "small" else sf_odd
    assert_matches_sql(job(spark, root), root, sql, drop=drop)
