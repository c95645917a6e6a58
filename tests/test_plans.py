"""Physical-plan checks: JVM-only fact, one shuffle of the lines by group, pushed-down filters."""

from __future__ import annotations

from pyspark.sql import functions as F

from erario.plans.models import models_from_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_is_jvm_only_with_one_group_shuffle(spark, sf_small):
    plan = _plan(models_from_dir(spark, sf_small).fct_budget_execution)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert plan.count("hashpartitioning(_gk") == 1
    assert "BroadcastHashJoin" in plan


def test_year_filter_reaches_the_scan(spark, sf_small):
    stg = models_from_dir(spark, sf_small).stg_budget_credits.filter(F.col("fiscal_year") == 2015)
    plan = _plan(stg)
    assert "PushedFilters: [IsNotNull(a_o), IsNotNull(org_id), EqualTo(a_o,2015)]" in plan


def test_staging_reads_only_needed_columns(spark, sf_small):
    plan = _plan(models_from_dir(spark, sf_small).fct_budget_execution)
    assert "ue_nombre" not in plan and "programa_nombre" not in plan
