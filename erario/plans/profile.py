"""Profiling jobs over the raw budget tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from erario.operators import profiling
from erario.plans.workspace import run_dir, save_parquet
from erario.sources.tables import CREDIT_TABLES, RAW_BUDGET_TABLES, read_table, table_path


def profiling_run(spark: SparkSession, root: str) -> DataFrame:
    """Column positions, types, NULL counts and sizes of the four raw tables; writes the numeric summaries of the readable ones."""
    found = profiling.profile_tables(spark, {name: table_path(root, name) for name in RAW_BUDGET_TABLES})
    readable = [r["dataset"] for r in found.filter("n_rows is not null").select("dataset").distinct().collect()]
    if readable:
        summaries = profiling.profile_numeric({name: read_table(spark, root, name) for name in readable})
        save_parquet(summaries, os.path.join(run_dir(spark, "profiling"), "numeric_summaries"))
    return found


def profile_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Exact numeric summaries of the four raw tables."""
    return profiling.profile_numeric({name: read_table(spark, root, name) for name in RAW_BUDGET_TABLES})


def profile_numeric_approx(spark: SparkSession, root: str) -> DataFrame:
    """Numeric summaries with sketch quartiles of the three credit tables."""
    return profiling.profile_numeric_approx({name: read_table(spark, root, name) for name in CREDIT_TABLES})
