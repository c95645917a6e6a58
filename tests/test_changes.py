"""Differences between two versions of the fact, worked out by hand."""

from __future__ import annotations

from erario.operators import changes
from erario.plans import storage
from erario.plans.models import BudgetModels
from erario.sources.tables import RawTables

SCHEMA = "fiscal_year bigint, inciso bigint, denominacion_inciso string, categoria string, record_count bigint, total_credito_vigente double, total_ejecucion double"


def test_added_removed_and_changed_rows(spark):
    before = [
        (2015, 1, "Old name", "x", 3, 30.0, 1.0),  # the agency is renamed
        (2015, 2, None, None, 1, None, 0.0),  # a key with NULL parts, unchanged
        (2015, 3, "c", "x", 1, 1e12, 0.0),  # differs by rounding alone
        (2015, 4, "d", "x", 1, None, 0.0),  # gets a total
        (None, 5, "e", "x", 2, 5.0, 0.0),  # one more record of amount 0
        (2015, 6, "f", "x", 1, 0.0, 0.0),
    ]
    after = [
        (2015, 1, "New name", "x", 3, 30.0, 1.0), (2015, 2, None, None, 1, None, 0.0), (2015, 3, "c", "x", 1, 1e12 + 1, 0.0),
        (2015, 4, "d", "x", 1, 4.0, 0.0), (None, 5, "e", "x", 3, 5.0, 0.0), (2015, 6, "f", "x", 1, 0.0, 0.5),
    ]
    got = changes.fact_changes(spark.createDataFrame(before, SCHEMA), spark.createDataFrame(after, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=lambda r: (r[1], r[4])) == [
        (2015, 1, "New name", "x", "added", None, 30.0, 0, 3),
        (2015, 1, "Old name", "x", "removed", 30.0, None, 3, 0),
        (2015, 4, "d", "x", "changed", None, 4.0, 1, 1),
        (None, 5, "e", "x", "changed", 5.0, 5.0, 2, 3),
        (2015, 6, "f", "x", "changed", 0.0, 0.0, 1, 1),
    ]


def test_the_report_counts_the_lines_of_the_batch(spark, sf_small):
    report = storage.fact_change_report(spark, sf_small).collect()
    _, batch = storage.split_batch(RawTables(spark, sf_small))
    assert sum(r["records_after"] - r["records_before"] for r in report) == BudgetModels(batch).stg_budget_credits.count()
