"""Stored tables that later runs replace, and the jobs that build on what an earlier run stored."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pytest

from erario.operators import marts, naming, single_source
from erario.plans import refresh, star, storage
from erario.plans.models import models_from_dir
from erario.plans.versions import StoredTable, VersionConflict, lake_table
from tests.helpers import assert_matches_sql

SCHEMA = "year long, name string, amount double"


@pytest.fixture
def table(spark):
    return StoredTable(spark, os.path.join(tempfile.mkdtemp(prefix="erario-table-"), "t"))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_versions_replace_and_stay_readable(spark, table):
    assert table.read() is None
    first, second = [(2015, "a", 1.0), (2016, "b", 2.0), (None, "c", None)], [(2016, "x/y z", 3.0), (2016, "b", 4.0)]
    table.replace(spark.createDataFrame(first, SCHEMA), "year")
    old = table.read()
    table.update(spark.createDataFrame(second, SCHEMA), emptied=(2015, 2016))
    assert rows(table.read()) == sorted([first[2], *second], key=repr)
    assert rows(old) == rows(table.read(0)) == sorted(first, key=repr)
    assert table.version(0).folders["__HIVE_DEFAULT_PARTITION__"] == table.version().folders["__HIVE_DEFAULT_PARTITION__"]
    table.replace(spark.createDataFrame([], SCHEMA), "year")
    assert table.read().count() == 0 and table.read().schema == old.schema


def test_a_run_that_stops_or_comes_second_replaces_nothing(spark, table):
    df = spark.createDataFrame([(1, "a", 1.0)], SCHEMA)
    table.replace(df)
    late = table.stage(df.union(df))  # written, never published
    assert table.read().count() == 1
    table.replace(df.limit(0))
    with pytest.raises(VersionConflict):
        table.publish(late)
    assert table.read().count() == 0


def test_another_process_replaces_the_marts(spark, sf_small):
    counts = {r["table_name"]: r["n_rows"] for r in storage.materialize_marts_job(spark, sf_small).collect()}
    table = lake_table(spark, sf_small, "fct_budget_execution")
    before = table.version()
    shared = spark.conf.get("spark.checkpoint.dir")
    job = (
        "import sys; from pyspark.sql import SparkSession; from erario.plans import storage\n"
        "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').config('spark.sql.shuffle.partitions', '4')"
        ".config('spark.checkpoint.dir', sys.argv[2]).getOrCreate()\n"
        "storage.materialize_marts_job(spark, sys.argv[1])\n"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", job, sf_small, shared], check=True, cwd=root, env=os.environ | {"PYTHONPATH": root}, timeout=900)
    after = table.version()
    assert after.number == before.number + 1 and not set(after.folders.values()) & set(before.folders.values())
    assert table.read().count() == table.read(before).count() == counts["fct_budget_execution"]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_jobs_match_reference_sql(spark, sf_small, sf_odd, which):
    root = sf_odd if which == "odd" else sf_small
    assert_matches_sql(star.deduplicated_budget_series(spark, root), root, single_source.DEDUPLICATED_BUDGET_SERIES_SQL)
    assert_matches_sql(storage.agency_name_resolution(spark, root), root, naming.AGENCY_NAME_RESOLUTION_SQL)
    assert_matches_sql(storage.fact_by_dimension_ids(spark, root), root, marts.FACT_BY_DIMENSION_IDS_SQL)
    names = {r["inciso"]: r["denominacion_inciso"] for r in lake_table(spark, root, "agency_names").read().collect()}
    renamed = lake_table(spark, root, "fct_budget_execution_by_agency_name").read().collect()
    assert {r["inciso"] for r in renamed} == set(names) and all(r["denominacion_inciso"] == names[r["inciso"]] for r in renamed)
    assert sum(r["record_count"] for r in renamed) == models_from_dir(spark, root).int_budget_unified.count()


def test_refresh_reports_seven_tasks_and_runs_again(spark, sf_small):
    first = refresh.weekly_refresh_run(spark, sf_small).collect()
    tasks = {r["task"]: (r["stage"], r["n_items"], r["n_open"]) for r in first}
    assert list(tasks) and len(first) == 7 and tasks["checks"][:2] == ("test", 18)
    assert all(tasks[name][0] == "build" and tasks[name][2] == 0 for name in storage.MART_TABLES)
    read = lambda name: lake_table(spark, sf_small, name).read()
    assert tasks["datasets"][2] == read("datasets_to_fetch").count() and tasks["documents"][2] == read("documents_to_fetch").count()
    assert tasks["csv_files"][2] == read("csv_landing").filter("status = 'skipped'").count()
    assert read("refresh_status").first()[0] == ("failed" if tasks["checks"][2] else "succeeded")
    assert sorted(refresh.weekly_refresh_run(spark, sf_small).collect()) == sorted(first)
