"""Lines are grouped and shuffled by few bytes, whatever texts they hold. All rows are made up for the tests."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from erario.operators import marts, recovery, single_source
from erario.plans.models import models_from_dir


def _keys(df) -> str:
    """The columns by which ``df`` groups and shuffles rows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return " ".join(a + b for a, b in re.findall(r"hashpartitioning\((.*)|Aggregate\(keys=\[(.*?)\]", plan))


def test_equal_lines_are_found_without_grouping_by_their_texts(spark, sf_odd):
    m = models_from_dir(spark, sf_odd)
    series = _keys(single_source.deduplicated_budget_series(m.stg_budget_credits, m.stg_pdf_extractions))
    drivers = _keys(single_source.programme_change_drivers(m.stg_budget_credits))
    assert "monto_vigente" in series and "monto_vigente" in drivers
    for text in ("org_nombre", "ue_nombre", "area_programatica", "tipo_gasto", "pdf_source_file"):
        assert text not in series and text not in drivers


def test_lines_whose_texts_only_join_alike_stay_apart(spark):
    texts = [("a", "b"), ("a", "b"), ("ab", ""), ("", "ab"), ("ab", None), (None, "ab"), ("1:a", "b"), ("a1:b", None), (None, None), ("-", None)]
    rows = spark.createDataFrame([(1, *t) for t in texts], "n long, x string, y string").withColumn("loaded_at", F.current_timestamp())
    assert sorted(r["copies"] for r in single_source._distinct(rows).collect()) == [1] * 8 + [2]


def test_large_tables_are_grouped_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(single_source, "TASK_LINES", 10)
    rows = spark.range(200).select((F.col("id") % 150).alias("n"), (F.col("id") % 3).cast("string").alias("x"), F.lit("a").alias("source"), F.current_timestamp().alias("loaded_at"))
    once = single_source._distinct(rows, "source").drop("source")
    assert once.rdd.getNumPartitions() == 20 > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(map(tuple, once.collect())) == [(n, 2 if n < 50 else 1) for n in range(150)]


def test_records_are_not_dealt_by_agency_and_year(spark):
    records = spark.createDataFrame([(1, 2020, 5.0), (1, 2020, 7.0), (2, 2020, 1.0), (None, 2020, 1.0)], "inciso long, fiscal_year long, monto double")
    official = spark.createDataFrame([(1, 2020, 6.0)], "inciso long, fiscal_year long, official_credit double").groupBy("inciso", "fiscal_year").agg(F.sum("official_credit").alias("official_credit"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        checked = recovery.with_official_credit(records, official)
        assert "SortMergeJoin" not in checked._jdf.queryExecution().executedPlan().toString()
        assert sorted((r["monto"], r["implausible"]) for r in checked.collect()) == [(1.0, False), (1.0, False), (5.0, False), (7.0, True)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_previous_values_shuffle_no_line_group_id(spark, sf_odd):
    m = models_from_dir(spark, sf_odd)
    lines = marts.previous_values(m.int_budget_unified)
    assert lines.columns == [*m.int_budget_unified.columns, "prev_year_credito", "prev_year_ejecucion"]
    assert "credito_vigente" in _keys(lines) and "budget_id" not in _keys(lines)
