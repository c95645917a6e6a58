"""Streaming jobs run to the end of the available input (trigger ``availableNow``).

Each job keeps its progress and its output under a fixed name, so a later run,
also from another process, goes on where the last one ended.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession

from erario.plans.versions import StoredTable, lake_folder, table_mark
from erario.sources.tables import table_path
from erario.streaming import catalog_feed, extraction_ingest, lake_inventory
from erario.streaming.tables import stream_table


def progress_folder(spark: SparkSession, root: str, job: str, table: str) -> str:
    """Where ``job`` keeps progress and output of its stream over ``table``.

    A folder of files grows and is followed. A table that is a single file can
    only be written anew, which starts a stream of its own.
    """
    path = table_path(root, table)
    files = spark._jvm.org.apache.hadoop.fs.Path(path)
    grows = files.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(files).isDirectory()
    return posixpath.join(lake_folder(spark, root), "streams", job if grows else f"{job}-{table_mark(spark, path)}")


def lake_inventory_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running object counts and bytes per zone over the lake listing stream."""
    out = progress_folder(spark, root, "lake_inventory", "lake_objects")
    objects = stream_table(spark, root, "lake_objects").select("path", "size_bytes", "modified_at")
    return lake_inventory.run_zone_counts(spark, objects, os.path.join(out, "zones"), os.path.join(out, "_checkpoint"))


def extraction_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Extraction records streamed through the gate into the staged table and the quarantine."""
    out = progress_folder(spark, root, "extraction_ingest", "pdf_extractions")
    records = stream_table(spark, root, "pdf_extractions")
    return extraction_ingest.run_extraction_ingest(spark, records, out, os.path.join(out, "_checkpoint"))


def catalog_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every catalog package, upserted by name from the response stream."""
    out = progress_folder(spark, root, "catalog_feed", "catalog_responses")
    responses = stream_table(spark, root, "catalog_responses")
    return catalog_feed.run_catalog_feed(responses, StoredTable(spark, os.path.join(out, "packages")), os.path.join(out, "_checkpoint"))
