"""The weekly refresh: take in all sources, rebuild and check the marts, report what is open."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.plans import ingest, storage
from erario.plans.models import BudgetModels
from erario.plans.versions import lake_table
from erario.sources.tables import RawTables, read_table


def _task(stage: str, task: str, items: DataFrame, is_open=None) -> DataFrame:
    """One row of the report: how many items a task had, and how many are open."""
    still = F.lit(0) if is_open is None else F.count_if(is_open)
    return items.agg(F.count(F.lit(1)).alias("n_items"), still.cast("long").alias("n_open")).select(
        F.lit(stage).alias("stage"), F.lit(task).alias("task"), "n_items", "n_open"
    )


def weekly_refresh_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the refresh and report, for each of its seven tasks, how many items it had and how many are still open.

    Under fixed names, each replacing what the last run stored: the datasets
    and documents still to fetch, the landing status of the CSV files, the
    three marts, the quality report, and this report with the run's outcome
    (``refresh_status``: failed if a check failed). Bad files and failed
    checks are counted and stop nothing.
    """

    def keep(name: str, rows: DataFrame) -> DataFrame:
        table = lake_table(spark, root, name)
        return table.read(table.replace(rows))

    listed = read_table(spark, root, "lake_objects").select(F.col("path").alias("lake_path")).distinct().withColumn("is_stored", F.lit(True))
    datasets = ingest.resource_manifest(spark, root).join(listed, "lake_path", "left").withColumn("is_stored", F.coalesce("is_stored", F.lit(False)))
    datasets = keep("datasets", datasets)
    keep("datasets_to_fetch", datasets.filter(~F.col("is_stored")))
    files = keep("csv_landing", ingest.csv_landing_run(spark, root))
    documents = keep("documents", ingest.document_discovery_run(spark, root))
    keep("documents_to_fetch", documents.filter("status = 'pending'"))

    models = BudgetModels(RawTables(spark, root))
    marts = storage.store_marts(models, root)
    checks = storage.check_models(models, marts, root)

    tasks = [
        _task("ingest", "datasets", datasets, ~F.col("is_stored")),
        _task("ingest", "csv_files", files, F.col("status") == "skipped"),
        _task("ingest", "documents", documents, F.col("status") == "pending"),
        *[_task("build", name, marts[name]) for name in storage.MART_TABLES],
        _task("test", "checks", checks, ~F.col("passed")),
    ]
    report = keep("refresh_report", reduce(DataFrame.unionByName, tasks))
    failed = report.filter("stage = 'test' and n_open > 0").agg((F.count(F.lit(1)) > 0).alias("failed"))
    keep("refresh_status", failed.select(F.when(F.col("failed"), "failed").otherwise("succeeded").alias("outcome")))
    return report
