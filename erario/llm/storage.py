"""Files that tasks write and read themselves, in any store that executors share."""

from __future__ import annotations

import posixpath
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

SAME_STORE = {"s3a": "s3", "s3n": "s3"}


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it. A path without a scheme is a mounted folder."""
    scheme, mark, rest = uri.partition(":")
    if not mark or "/" in scheme:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(f"{SAME_STORE.get(scheme, scheme)}:{rest}")


def shared_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run below ``spark.checkpoint.dir``, which all executors reach."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return posixpath.join(shared, f"{job}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` written as Parquet and read again: computed once, safe from lost executors, and of a size that Spark knows."""
    path = posixpath.join(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Deal few small rows that stand for much work, such as file names, over all shuffle partitions; without a number Spark would put them in one task.

    Rows that an aggregation has dealt by ``columns`` already stay where they are, so name none after one.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def new_file(folder: str, prefix: str, ending: str) -> str:
    """A name that no other attempt of the task uses, so a repeated task never touches a finished file."""
    return posixpath.join(folder, f"{prefix}-{uuid.uuid4().hex}{ending}")
