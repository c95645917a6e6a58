"""Stored tables that later runs replace, whole or by partition, without touching a file that is there.

A table is a folder of data written by any number of runs, and a log of
versions. A version is one small file that names the folder of each partition.
A run writes its data to a new folder first and then adds the next version;
until that moment readers see the old one, and a run that stops halfway leaves
it as it was. Partitions that a version does not replace keep their files.
Older versions stay readable; nothing here removes data.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from erario.plans.workspace import shared_dir

LOG, DATA = "_versions", "data"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class VersionConflict(RuntimeError):
    """Another run has stored a version in the meantime; nothing of its work is lost or replaced."""


@dataclass(frozen=True)
class Version:
    """What one version of a table consists of: its schema, partition column, and a folder for each partition."""

    number: int
    schema: dict
    partition: str | None
    folders: dict[str, str]


class StoredTable:
    """A table at a fixed ``path``. Partition values must be few, as a version lists them all."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._hadoop = spark._jvm.org.apache.hadoop.fs

    def _path(self, *parts: str):
        return self._hadoop.Path(posixpath.join(self.path, *parts))

    def _files(self):
        return self._path().getFileSystem(self.spark._jsc.hadoopConfiguration())

    def version(self, number: int | None = None) -> Version | None:
        """The latest version, or that of a number; None for a table that was never stored."""
        if number is None:
            found = self._files().globStatus(self._path(LOG, "*.json")) or []
            number = max((int(f.getPath().getName().partition(".")[0]) for f in found), default=None)
            if number is None:
                return None
        text = self.spark.read.text(posixpath.join(self.path, LOG, f"{number:012d}.json"), wholetext=True).first()[0]
        return Version(number, **json.loads(text))

    def read(self, version: Version | int | None = None) -> DataFrame | None:
        """The rows of a version (the latest unless given), or None for a table that was never stored.

        A filter on the partition column reads only the folders it needs.
        """
        version = version if isinstance(version, Version) else self.version(version)
        if version is None:
            return None
        schema = StructType.fromJson(version.schema)
        if not version.folders:
            return self.spark.createDataFrame([], schema)
        base = posixpath.join(self.path, DATA)
        rows = self.spark.read.schema(schema).option("basePath", base).parquet(*(posixpath.join(base, f) for f in version.folders.values()))
        return rows.select(schema.names)

    def stage(self, rows: DataFrame, partition: str | None = None, sort: tuple[str, ...] = ()) -> Version:
        """Write ``rows`` as the table's next content, in a folder for each value of ``partition``, for :meth:`publish`."""
        before = self.version()
        return Version(before.number + 1 if before else 0, rows.schema.jsonValue(), partition, self._write(rows, partition, sort))

    def replace(self, rows: DataFrame, partition: str | None = None, sort: tuple[str, ...] = ()) -> Version:
        """Store ``rows`` as the table's new content."""
        return self.publish(self.stage(rows, partition, sort))

    def update(self, rows: DataFrame, sort: tuple[str, ...] = (), emptied: tuple = ()) -> Version:
        """Replace the partitions that ``rows`` has rows for, drop those in ``emptied`` that it has none for, and keep all others as they are."""
        before = self.version()
        if before is None or before.partition is None:
            raise ValueError(f"{self.path} is not stored in partitions")
        gone = {NULL_PARTITION if value is None else str(value) for value in emptied}
        kept = {value: folder for value, folder in before.folders.items() if value not in gone}
        return self.publish(Version(before.number + 1, before.schema, before.partition, kept | self._write(rows, before.partition, sort)))

    def put(self, rows: DataFrame, partition: str) -> Version:
        """Store ``rows`` over the partitions they belong to, in a table that may not exist yet."""
        return self.update(rows) if self.version() else self.replace(rows, partition)

    def _write(self, rows: DataFrame, partition: str | None, sort: tuple[str, ...]) -> dict[str, str]:
        """Write ``rows`` to a new folder; returns the folder of each partition."""
        run = f"run={uuid.uuid4().hex}"
        target = posixpath.join(self.path, DATA, run)
        if sort:
            rows = rows.sortWithinPartitions(*([partition] if partition else []), *sort)
        writer = rows.write.mode("errorifexists")
        (writer.partitionBy(partition) if partition else writer).parquet(target)
        if not partition:
            return {"": run}
        names = [f.getPath().getName() for f in self._files().globStatus(self._path(DATA, run, f"{partition}=*")) or []]
        return {name.partition("=")[2]: posixpath.join(run, name) for name in names}

    def publish(self, version: Version) -> Version:
        """Make a version the table's latest; fails if another run has stored one of its number."""
        content = json.dumps({"schema": version.schema, "partition": version.partition, "folders": version.folders})
        files = self._files()
        draft, final = self._path(LOG, f".{uuid.uuid4().hex}"), self._path(LOG, f"{version.number:012d}.json")
        stream = files.create(draft, False)
        stream.write(bytearray(content, "utf-8"))
        stream.close()
        context = self._hadoop.FileContext.getFileContext(files.getUri(), self.spark._jsc.hadoopConfiguration())
        options = self.spark.sparkContext._gateway.new_array(getattr(self._hadoop, "Options$Rename"), 0)
        try:
            context.rename(draft, final, options)  # fails if the number is taken
        except Py4JJavaError as error:
            if "FileAlreadyExists" in str(error.java_exception.getClass().getName()):
                raise VersionConflict(f"{self.path} has a version {version.number} by another run") from error
            raise
        return version


def lake_folder(spark: SparkSession, root: str) -> str:
    """Where all runs over the raw tables in ``root`` keep their stored tables, models and progress."""
    source = spark._jvm.org.apache.hadoop.fs.Path(root)
    whole = source.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(source).toString()
    return posixpath.join(shared_dir(spark), "erario-lake", f"{source.getName()}-{hashlib.sha1(whole.encode()).hexdigest()[:12]}")


def lake_table(spark: SparkSession, root: str, name: str) -> StoredTable:
    """The stored table ``name`` that belongs to the raw tables in ``root``."""
    return StoredTable(spark, posixpath.join(lake_folder(spark, root), name))


def table_mark(spark: SparkSession, path: str) -> str:
    """A short mark of the files of a stored table; it changes when a file is added or written anew."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = place.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(place)
    files = sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in found)
    return hashlib.sha1(json.dumps(files).encode()).hexdigest()[:12]
