"""Session-level settings the jobs depend on: the shared checkpoint folder and
scratch space under it.

Iterative jobs (graph walks, many-file loads) cut their lineage with
``DataFrame.checkpoint()``. On a cluster that folder must be shared storage,
so it is read from the session (``spark.checkpoint.dir``). A folder is only
made up when the setting is missing and Spark runs in local mode.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder the session names, or None when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only in local mode.

    A cluster without ``spark.checkpoint.dir`` is a configuration error: a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, S3, ABFS) before running iterative jobs"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-ckpt-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint folder.

    Used for intermediate tables that must outlive a lost executor, and for
    per-run working space of jobs that write files (status reports,
    test fixtures).
    """
    base = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{base}/tidewater/{label}-{uuid.uuid4().hex[:12]}"
    local = to_local_path(path)
    if local is not None:
        os.makedirs(local, exist_ok=True)
    return path


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage: later steps, and recomputation after a lost executor, start
    from the files instead of from the source. Size estimates start anew from the files
    too. A checkpoint keeps the estimate of the plan behind it, which squares with each join
    of a table with itself and fills the memory of the planner in long loops.
    """
    spark = df.sparkSession
    path = f"{scratch_dir(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def to_local_path(uri: str) -> str | None:
    """The local path of a ``file:`` URI or bare path, else None."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    if "://" in uri:
        return None
    return uri
