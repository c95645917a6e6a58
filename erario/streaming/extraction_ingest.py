"""Streaming ingest of extracted records: gate, type, range-check and quarantine.

Each micro-batch is split in one pass into staged and rejected records.
Both go to append tables with one folder per batch and attempt; readers
take one committed attempt per batch, so a batch replayed after a stop is
counted once: every record lands exactly once however often the job stops
and restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from erario.operators.extraction import split_extractions
from erario.streaming.tables import appended_batches, version_path


def _write_batch(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        staged, rejected = split_extractions(batch)
        staged.drop("loaded_at").write.mode("errorifexists").parquet(version_path(os.path.join(out, "staged"), batch_id))
        rejected.write.mode("errorifexists").parquet(version_path(os.path.join(out, "quarantine"), batch_id))

    return write


def run_extraction_ingest(spark: SparkSession, records_stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Process every available record; returns the staged table (all batches so far)."""
    query = (
        records_stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_write_batch(out))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return staged_table(spark, out)


def staged_table(spark: SparkSession, out: str) -> DataFrame:
    return appended_batches(spark, os.path.join(out, "staged"))


def quarantine_table(spark: SparkSession, out: str) -> DataFrame:
    return appended_batches(spark, os.path.join(out, "quarantine"))


def _sql() -> str:
    from erario.operators.extraction import STG_PDF_EXTRACTIONS_SQL

    return (
        "SELECT inciso, denominacion_inciso, categoria, monto, fiscal_year, pdf_source_file, data_source "
        f"FROM ({STG_PDF_EXTRACTIONS_SQL})"
    )


# Reference SQL (DuckDB): the staged table after the whole stream.
EXTRACTION_STREAM_INGEST_SQL = _sql()
