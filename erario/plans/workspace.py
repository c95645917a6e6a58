"""Where jobs write: a fresh folder per run under the cluster's shared checkpoint folder.

The shared folder is the session's ``spark.checkpoint.dir`` (the same place
Spark keeps checkpoints), so written tables survive the loss of any executor.
Each run takes a new sub-folder. Writers replace existing output only inside
folders this process made in the current run; anywhere else a write refuses
to touch existing files, so the library never removes data it did not write.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    return configured


_OWNED: set[str] = set()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job``; output under it may be replaced during the run."""
    path = os.path.join(shared_dir(spark), "erario-runs", f"{job}-{uuid.uuid4().hex[:12]}")
    _OWNED.add(path.rstrip("/"))
    return path


def owned(path: str) -> bool:
    """Whether ``path`` lies in a folder this process made in the current run."""
    p = path.rstrip("/")
    return any(p == o or p.startswith(o + "/") for o in _OWNED)


def save_parquet(df, path: str) -> str:
    """Write ``df`` as Parquet at ``path`` under the replacement rule of :func:`write_mode`."""
    df.write.mode(write_mode(path)).parquet(path)
    return path


def write_mode(path: str) -> str:
    """'overwrite' inside this run's own folders, else 'errorifexists' (existing data is never removed)."""
    return "overwrite" if owned(path) else "errorifexists"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared folder when the context has none yet."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(base, "erario-checkpoints"))
    return base
