"""Year-partitioned fact storage, year upserts and the declared checks."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from erario.operators import quality
from erario.plans import storage
from erario.plans.models import BudgetModels
from erario.plans.versions import StoredTable
from erario.sources.tables import RawTables


def _table(spark):
    return StoredTable(spark, os.path.join(tempfile.mkdtemp(prefix="erario-table-"), "fact"))


def test_upsert_touches_only_affected_years_and_is_idempotent(spark, sf_small):
    full = RawTables(spark, sf_small)
    base = RawTables(spark, None, {
        "credit_lines_int": full.credit_lines_int,
        "credit_lines_text": storage.empty_like(spark, full.credit_lines_text),
        "credit_lines_2021": full.credit_lines_2021,
        "pdf_extractions": full.pdf_extractions,
    })
    # The batch: the 2020 text lines of one agency, spelled as its canonical name so no name changes.
    canonical = BudgetModels(base).canonical_names.filter(F.col("inciso") == 5).first()["canonical_name"]
    batch_rows = full.credit_lines_text.filter((F.col("a_o") == 2020) & (F.col("org_id") == 5)).withColumn(
        "org_nombre", F.lit(canonical)
    )
    batch = RawTables(spark, None, {
        "credit_lines_int": storage.empty_like(spark, full.credit_lines_int),
        "credit_lines_text": batch_rows,
        "credit_lines_2021": storage.empty_like(spark, full.credit_lines_2021),
        "pdf_extractions": storage.empty_like(spark, full.pdf_extractions),
    })
    table = _table(spark)
    storage.store_fact(BudgetModels(base).fct_budget_execution, table)
    before = table.version().folders
    affected = storage.upsert_fact_years(table, base, batch)
    assert 2020 in affected and set(affected) <= {2020, 2021}
    after = table.version().folders
    untouched = [year for year in before if year not in map(str, affected)]
    assert untouched and all(after[year] == before[year] for year in untouched) and after["2020"] != before.get("2020")
    expected = BudgetModels(storage._union_all(spark, base, batch)).fct_budget_execution
    stored = table.read()
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0
    first_rows = sorted(map(tuple, stored.collect()), key=repr)
    storage.upsert_fact_years(table, base, batch)
    again = sorted(map(tuple, table.read().collect()), key=repr)
    assert again == first_rows


def test_year_filter_reads_one_partition(spark, sf_small):
    stored = storage.store_fact(BudgetModels(RawTables(spark, sf_small)).fct_budget_execution, _table(spark))
    plan = stored.filter(F.col("fiscal_year") == 2015)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(fiscal_year" in plan and "= 2015" in plan
    assert dict(stored.dtypes)["fiscal_year"] == "bigint"


def test_each_check_kind_fails_on_bad_data(spark):
    fact = spark.createDataFrame(
        [("a", 2015, 1), ("a", 2015, 2), (None, None, 3), ("b", 2016, None)],
        "execution_id string, fiscal_year bigint, inciso bigint",
    )
    dim = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "inciso bigint, denominacion_inciso string")
    checks = [
        quality.Check("fct", "execution_id", "not_null"),
        quality.Check("fct", "execution_id", "unique"),
        quality.Check("fct", "inciso", "relationships", "dim", "inciso"),
        quality.Check("dim", "inciso", "unique"),
    ]
    got = {(r["column"], r["check"], r["model"]): (r["failures"], r["passed"]) for r in
           quality.quality_report(spark, {"fct": fact, "dim": dim}, checks).collect()}
    assert got == {
        ("execution_id", "not_null", "fct"): (1, False),
        ("execution_id", "unique", "fct"): (1, False),
        ("inciso", "relationships", "fct"): (2, False),
        ("inciso", "unique", "dim"): (1, False),
    }
    report = quality.quality_report(spark, {"fct": fact, "dim": dim}, checks)
    try:
        storage.enforce_quality(report)
    except quality.QualityCheckFailed:
        pass
    else:
        raise AssertionError("a failing check must fail the run")
