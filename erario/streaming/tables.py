"""Streaming sources over stored tables, and per-batch tables for stream outputs.

Stream outputs keep one folder per micro-batch and attempt
(``v=<batch id>/attempt=<id>``). A batch replayed after a restart writes a
new attempt instead of removing anything; a replay carries the same input
rows, so readers take one committed attempt per batch. Snapshot readers take
the highest batch.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.sources.tables import table_path


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the rows of table ``name`` under ``root``, new files picked up as they land.

    The file source reads folders or globs; a table kept as one file is read
    through a glob matching exactly that file. The schema comes from the
    table's footer, as streams need it up front.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    glob = path if os.path.isdir(path) else path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(glob)


def version_path(table: str, batch_id: int) -> str:
    """A new attempt folder for one micro-batch."""
    return os.path.join(table, f"v={batch_id:012d}", f"attempt=a{uuid.uuid4().hex}")


def write_version(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("errorifexists").parquet(version_path(table, batch_id))


def _committed(spark: SparkSession, table: str) -> DataFrame | None:
    """All rows of one complete attempt per batch, or None when no batch is complete.

    An attempt is complete once Spark has put its ``_SUCCESS`` file there. A
    folder that can't be listed or read raises; only a missing one is empty.
    """
    marks = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(table, "v=*", "attempt=*", "_SUCCESS"))
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    attempts = {}
    for path in sorted(status.getPath().getParent().toString() for status in found):
        attempts.setdefault(path.rsplit("/", 2)[1], path)
    return spark.read.option("basePath", table).parquet(*attempts.values()) if attempts else None


def latest_version(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """Rows of the highest batch (below ``before`` when given), or None when there is none."""
    rows = _committed(spark, table)
    if rows is None:
        return None
    versions = rows.select("v").distinct()
    if before is not None:
        versions = versions.filter(F.col("v") < before)
    top = versions.agg(F.max("v")).first()[0]
    if top is None:
        return None
    return rows.filter(F.col("v") == top).drop("v", "attempt")


def appended_batches(spark: SparkSession, table: str) -> DataFrame:
    """All rows of an append table, one committed attempt per batch."""
    return _committed(spark, table).drop("v", "attempt")
