"""Access to the raw budget tables stored as Parquet under one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CREDIT_TABLES = ("credit_lines_int", "credit_lines_text", "credit_lines_2021")
EXTRACTION_TABLE = "pdf_extractions"
RAW_BUDGET_TABLES = CREDIT_TABLES + (EXTRACTION_TABLE,)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


class RawTables:
    """The four raw budget inputs of one lake snapshot, read lazily.

    Callers may substitute any table (for example a smaller batch) through
    ``overrides``; everything downstream takes DataFrames, not paths.
    """

    def __init__(self, spark: SparkSession, root: str | None, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.overrides = dict(overrides or {})

    def get(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if self.root is None:
            raise KeyError(f"table {name!r} was not given and no root folder is set")
        return read_table(self.spark, self.root, name)

    @property
    def credit_lines_int(self) -> DataFrame:
        return self.get("credit_lines_int")

    @property
    def credit_lines_text(self) -> DataFrame:
        return self.get("credit_lines_text")

    @property
    def credit_lines_2021(self) -> DataFrame:
        return self.get("credit_lines_2021")

    @property
    def pdf_extractions(self) -> DataFrame:
        return self.get("pdf_extractions")

    def with_tables(self, **tables: DataFrame) -> "RawTables":
        merged = dict(self.overrides)
        merged.update(tables)
        return RawTables(self.spark, self.root, merged)
