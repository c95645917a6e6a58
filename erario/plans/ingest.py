"""Ingest jobs: catalog manifest, CSV landing, document discovery and landing, the lake's state.

Jobs that write take a fresh run folder under the shared checkpoint folder
as their lake root. The CSV tokens are checkpointed once per job, so the
Python tokenizing step runs once however many aggregations read them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.operators import extraction, staging
from erario.sources import catalog, csv_payloads, lake, pages, registry
from erario.sources.tables import RawTables, read_table
from erario.plans.models import BudgetModels
from erario.plans.storage import MART_TABLES, store_tables
from erario.plans.versions import lake_table
from erario.plans.workspace import ensure_checkpoint_dir, run_dir, save_parquet


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# Catalog.
def catalog_packages(spark: SparkSession, root: str) -> DataFrame:
    """Packages of the finance organisation with short titles and resource formats."""
    return catalog.catalog_packages(_t(spark, root, "catalog_responses"))


def catalog_csv_resources(spark: SparkSession, root: str) -> DataFrame:
    """CSV resources with usable URLs of the organisation's packages."""
    return catalog.catalog_csv_resources(_t(spark, root, "catalog_responses"))


def catalog_ingest_run(spark: SparkSession, root: str) -> DataFrame:
    """Download manifest from stored responses; writes the manifest, the set-aside bodies and route counts."""
    responses = _t(spark, root, "catalog_responses")
    out = run_dir(spark, "catalog_ingest")
    manifest = catalog.catalog_manifest(responses)
    save_parquet(manifest, os.path.join(out, "manifest"))
    save_parquet(catalog.rejected_responses(responses), os.path.join(out, "rejected_responses"))
    stored = spark.read.parquet(os.path.join(out, "manifest"))
    routes = stored.groupBy(F.when(F.col("via_datastore"), "datastore").otherwise("direct").alias("route")).count()
    save_parquet(routes, os.path.join(out, "route_counts"))
    return stored


def resource_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Catalog CSV resources plus the hand-listed datasets, with URLs and lake paths."""
    return catalog.resource_manifest(
        catalog.catalog_manifest(_t(spark, root, "catalog_responses")), _t(spark, root, "listed_resources")
    )


# CSV payloads.
def _tokens(spark: SparkSession, root: str):
    ensure_checkpoint_dir(spark)
    files = _t(spark, root, "csv_files")
    tokens = csv_payloads.tokenize(files).checkpoint(eager=True)
    status = csv_payloads.landing_status(files, tokens)
    return files, tokens, status, csv_payloads.ok_tokens(tokens, status)


def _land_files(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Land every good file as a dataset; gives the stored status of all files, the good files' tokens and their column names."""
    files, _, status, ok = _tokens(spark, root)
    status = status.checkpoint(eager=True)
    names = csv_payloads.sanitize_columns(ok)
    robust = csv_payloads.csv_robust(ok)
    out = run_dir(spark, "csv_landing")
    csv_payloads.land_files(ok, csv_payloads.newest_of_each_name(status, files), names, robust, out)
    save_parquet(status, os.path.join(out, "landing_status"))
    return spark.read.parquet(os.path.join(out, "landing_status")), ok, names


def csv_landing_run(spark: SparkSession, root: str) -> DataFrame:
    """Parse every payload, land the good ones as Parquet datasets, and report each file's status."""
    return _land_files(spark, root)[0]


def fact_from_files_run(spark: SparkSession, root: str) -> DataFrame:
    """The execution fact of the fetched credit files and the extraction records.

    Lands the files, stores the skipped ones with their reasons, and replaces
    the fact and both dimensions that an earlier run built from files.
    """
    status, ok, names = _land_files(spark, root)
    lake_table(spark, root, "skipped_credit_files").replace(status.filter(F.col("status") == "skipped"))
    models = BudgetModels(RawTables(spark, root))
    models.__dict__["stg_budget_credits"] = staging.stage_file_credits(csv_payloads.csv_credit_lines(ok, names))
    models.keep_line_groups()
    return store_tables(spark, root, {f"{name}_from_files": getattr(models, name) for name in MART_TABLES})["fct_budget_execution_from_files"]


def csv_inferred(spark: SparkSession, root: str) -> DataFrame:
    """Column types of each landed payload from its first 5000 rows; writes the files that later values make fail."""
    ok = _tokens(spark, root)[3]
    save_parquet(csv_payloads.inferred_conflicts(ok), os.path.join(run_dir(spark, "csv_inferred"), "failed_files"))
    return csv_payloads.csv_inferred(ok)


def csv_robust(spark: SparkSession, root: str) -> DataFrame:
    """Column types of each landed payload over all rows."""
    return csv_payloads.csv_robust(_tokens(spark, root)[3])


def sanitize_columns(spark: SparkSession, root: str) -> DataFrame:
    """Portable column names of each landed payload."""
    return csv_payloads.sanitize_columns(_tokens(spark, root)[3])


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Columns whose type or position differs between landed files."""
    ok = _tokens(spark, root)[3]
    return csv_payloads.schema_drift_report(csv_payloads.csv_robust(ok), csv_payloads.sanitize_columns(ok))


def csv_credit_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed credit lines of landed credit files, columns matched by header name."""
    ok = _tokens(spark, root)[3]
    return csv_payloads.csv_credit_lines(ok, csv_payloads.sanitize_columns(ok))


# The lake.
def lake_write(spark: SparkSession, root: str) -> DataFrame:
    """Store the 2021 credit lines under the lake's transparency zone, in place of an earlier run's, and read them back."""
    table = lake_table(spark, root, "raw/transparency/credito_2021")
    return table.read(table.replace(_t(spark, root, "credit_lines_2021")))


def lake_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per prefix: file count, MiB and the first five files."""
    return lake.lake_inventory(_t(spark, root, "lake_objects"))


def source_registration(spark: SparkSession, root: str) -> DataFrame:
    """File counts of the seven registered raw tables (obsolete names dropped)."""
    return registry.register_sources(spark, _t(spark, root, "lake_objects"))


# Documents.
def document_links(spark: SparkSession, root: str) -> DataFrame:
    """Budget document links on the stored portal pages."""
    return pages.document_links(_t(spark, root, "portal_pages")).drop("fetched_at")


def pending_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each link as cached or pending, and whether it is the one fetched for its file name."""
    links = pages.document_links(_t(spark, root, "portal_pages"))
    return lake.pending_documents(links, _t(spark, root, "lake_objects"))


def document_discovery_run(spark: SparkSession, root: str) -> DataFrame:
    """One row per linked file name, cached or pending; writes the links, the work list and status counts."""
    ensure_checkpoint_dir(spark)
    links = pages.document_links(_t(spark, root, "portal_pages")).checkpoint(eager=True)
    found = lake.document_discovery(links, _t(spark, root, "lake_objects"))
    out = run_dir(spark, "document_discovery")
    save_parquet(links, os.path.join(out, "links"))
    save_parquet(found, os.path.join(out, "discovered"))
    stored = spark.read.parquet(os.path.join(out, "discovered"))
    save_parquet(stored.filter(F.col("status") == "pending"), os.path.join(out, "work_list"))
    save_parquet(stored.groupBy("status").count(), os.path.join(out, "status_counts"))
    return stored


def document_landing(spark: SparkSession, root: str) -> DataFrame:
    """Store every document's bytes by file name under raw/pdfs/ and read them back with sizes."""
    lake_root = run_dir(spark, "document_landing")
    landed = save_parquet(lake.land_documents(_t(spark, root, "lake_objects"), lake_root), os.path.join(lake_root, "landed"))
    return lake.read_documents(spark.read.parquet(landed), lake_root)


def document_extraction_yield(spark: SparkSession, root: str) -> DataFrame:
    """Per stored document: checkpoint, raw and staged record counts."""
    raw = _t(spark, root, "pdf_extractions")
    return lake.extraction_yield(_t(spark, root, "lake_objects"), raw, extraction.stg_pdf_extractions(raw))


def extraction_resume(spark: SparkSession, root: str) -> DataFrame:
    """Documents still to extract (or corrupt); stores the merged records and this work list in place of the last run's."""
    lake_table(spark, root, "processed/pdf_extractions").replace(_t(spark, root, "pdf_extractions"))
    work = lake_table(spark, root, "documents_to_extract")
    return work.read(work.replace(lake.extraction_pending(_t(spark, root, "lake_objects"))))


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counts per stream: catalog routes, document statuses, CSV landing statuses."""
    ensure_checkpoint_dir(spark)
    manifest = catalog.catalog_manifest(_t(spark, root, "catalog_responses"))
    cat = manifest.select(F.lit("catalog").alias("stream"), F.when(F.col("via_datastore"), "datastore").otherwise("direct").alias("outcome"))
    links = pages.document_links(_t(spark, root, "portal_pages"))
    docs = lake.document_discovery(links, _t(spark, root, "lake_objects")).select(F.lit("documents").alias("stream"), F.col("status").alias("outcome"))
    files = _t(spark, root, "csv_files")
    status = csv_payloads.landing_status(files, csv_payloads.tokenize(files))
    csvs = status.select(F.lit("csv").alias("stream"), F.col("status").alias("outcome"))
    counts = cat.unionByName(docs).unionByName(csvs).groupBy("stream", "outcome").agg(F.count(F.lit(1)).alias("_n"))
    cells = spark.createDataFrame(
        [("catalog", "datastore"), ("catalog", "direct"), ("documents", "cached"), ("documents", "pending"), ("csv", "ok"), ("csv", "skipped")],
        "stream string, outcome string",
    )
    return cells.join(counts, ["stream", "outcome"], "left").select(
        "stream", "outcome", F.coalesce("_n", F.lit(0)).cast("bigint").alias("n")
    )
