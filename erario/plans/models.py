"""The budget model graph, from raw tables to the star schema, as lazy DataFrames.

Staging and intermediate relations are views: each is a DataFrame whose plan
Catalyst inlines into every consumer, so nothing is stored until a mart is
written. ``BudgetModels`` builds each relation once per instance and hands
the same DataFrame to every consumer.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from erario.operators import conform, extraction, marts, staging
from erario.plans.workspace import ensure_checkpoint_dir
from erario.sources.tables import RawTables


class BudgetModels:
    """Every relation of the budget star schema for one set of raw tables."""

    def __init__(self, raw: RawTables, loaded_at: str | None = None):
        self.raw = raw
        self.loaded_at = loaded_at

    @cached_property
    def stg_budget_credits(self) -> DataFrame:
        r = self.raw
        return staging.stg_budget_credits(r.credit_lines_int, r.credit_lines_text, r.credit_lines_2021, self.loaded_at)

    @cached_property
    def stg_pdf_extractions(self) -> DataFrame:
        return extraction.stg_pdf_extractions(self.raw.pdf_extractions, self.loaded_at)

    @cached_property
    def canonical_names(self) -> DataFrame:
        return conform.canonical_names(self.stg_budget_credits)

    @cached_property
    def repaired_pdf(self) -> DataFrame:
        return conform.repair_names(self.stg_pdf_extractions, self.canonical_names)

    @cached_property
    def conformed_credits(self) -> DataFrame:
        return conform.conform_credits(self.stg_budget_credits)

    @cached_property
    def conformed_pdf(self) -> DataFrame:
        return conform.conform_pdf(self.repaired_pdf)

    @cached_property
    def int_budget_unified(self) -> DataFrame:
        return conform.int_budget_unified(self.conformed_credits, self.conformed_pdf)

    @cached_property
    def previous_values(self) -> DataFrame:
        return marts.previous_values(self.int_budget_unified)

    @cached_property
    def int_budget_enriched(self) -> DataFrame:
        return marts.enrich(self.previous_values)

    @cached_property
    def line_groups(self) -> DataFrame:
        """Lines folded per (agency, category, year, source, name): the one pass the marts share."""
        return marts.line_groups(self.int_budget_unified)

    def keep_line_groups(self) -> "BudgetModels":
        """Checkpoint the line groups (small) so the three marts read lines only once."""
        ensure_checkpoint_dir(self.raw.spark)
        self.__dict__["line_groups"] = self.line_groups.checkpoint(eager=True)
        for name in ("fct_budget_execution", "dim_incisos", "dim_categories"):
            self.__dict__.pop(name, None)
        return self

    @cached_property
    def fct_budget_execution(self) -> DataFrame:
        return marts.fact_from_groups(self.line_groups)

    @cached_property
    def dim_incisos(self) -> DataFrame:
        return marts.dim_incisos(self.line_groups)

    @cached_property
    def dim_categories(self) -> DataFrame:
        ensure_checkpoint_dir(self.raw.spark)
        return marts.dim_categories(self.line_groups)


def models_from_dir(spark, root: str, loaded_at: str | None = None) -> BudgetModels:
    """The model graph over the raw tables stored under ``root``."""
    return BudgetModels(RawTables(spark, root), loaded_at)
