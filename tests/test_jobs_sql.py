"""Stored-table, lake and model-input jobs against their reference SQL."""

from __future__ import annotations

import pytest

from erario.operators import  quality
from erario.plans import ingest, storage
from erario.sources import catalog
from erario.sources.tables import read_table
from erario.streaming import  lake_inventory


def test_lake_write_round_trip(spark, sf_small):
    source = read_table(spark, sf_small, "credit_lines_2021")
    back = ingest.lake_write(spark, sf_small)
    assert back.columns == source.columns
    assert [f.dataType for f in back.schema] == [f.dataType for f in source.schema]
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0


def test_quality_gate_fails_the_run_on_violations(spark, sf_small, sf_mid):
    # On the smallest tables some agencies have only NULL names: fact rows without a dimension row.
    report = {(r["model"], r["column"], r["check"]): r["failures"] for r in storage.quality_report_run(spark, sf_small).collect()}
    assert report[("fct_budget_execution", "inciso", "relationships")] > 0
    try:
        storage.budget_quality_report(spark, sf_small)
    except quality.QualityCheckFailed:
        pass
    else:
        raise AssertionError("a failed check must fail the run")
    assert storage.budget_quality_report(spark, sf_mid).count() == 18
