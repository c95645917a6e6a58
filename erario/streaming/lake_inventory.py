"""Running object counts and bytes per lake zone, from a stream of listed objects.

A grouped streaming aggregation keeps one state row per zone in Spark's
checkpointed state store; the file source records which files were read.
A restart resumes from the checkpoint, so no object is counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.streaming.tables import latest_version, write_version


def zone_of(path: Column) -> Column:
    """The first two path segments with a trailing '/' ('raw/pdfs/')."""
    return F.regexp_extract(path, r"^([^/]+/[^/]+/)", 1)


def zone_counts(objects: DataFrame) -> DataFrame:
    """Per zone: objects, total bytes, latest modification and empty objects (folder markers excluded)."""
    files = objects.filter(~F.col("path").endswith("/")).withColumn("zone", zone_of(F.col("path")))
    return files.filter(F.col("zone") != "").groupBy("zone").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("modified_at").alias("last_modified"),
        F.count_if(F.col("size_bytes") == 0).alias("n_empty"),
    )


def run_zone_counts(spark: SparkSession, objects_stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Process every available object, keeping the zone table current after each micro-batch."""
    counts = zone_counts(objects_stream)
    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: write_version(batch, table, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_version(spark, table)


# Reference SQL (DuckDB) of the final zone table over the whole listing.
LAKE_INVENTORY_STREAM_SQL = (
    "SELECT zone, CAST(count(*) AS BIGINT) AS n_objects, CAST(sum(size_bytes) AS BIGINT) AS total_bytes, "
    "max(modified_at) AS last_modified, CAST(count(*) FILTER (WHERE size_bytes = 0) AS BIGINT) AS n_empty FROM ("
    "SELECT regexp_extract(path, '^([^/]+/[^/]+/)', 1) AS zone, size_bytes, modified_at FROM lake_objects "
    "WHERE NOT ends_with(path, '/')) WHERE zone <> '' GROUP BY zone"
)
