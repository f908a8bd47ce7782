"""Shared folders for checkpoints and job outputs.

On a cluster, ``spark.checkpoint.dir`` names a folder on shared storage that every
executor can reach; it is read from the session and used for checkpoints and for
intermediate tables. Only when it is unset (a local session, a test) is a folder chosen
here: one beside the session's warehouse directory, which also lives on storage that the
session's tables use.
"""

from __future__ import annotations

import atexit
import contextlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Returns the session's checkpoint folder, choosing one only when none is set."""
    current = _configured_checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return spark.sparkContext.getCheckpointDir() or current
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    spark.sparkContext.setCheckpointDir(f"{warehouse}/_wayfarer_checkpoints")
    return spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Folder under which jobs write their intermediate and staged files."""
    return ensure_checkpoint_dir(spark).rstrip("/") + "/wayfarer"


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path for one run of a job (not created until written)."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _remove(spark: SparkSession, path: str) -> None:
    """Removes a folder of this run when the process ends; a lost JVM leaves it behind."""
    with contextlib.suppress(Exception):
        jvm = spark.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(jvm.org.apache.hadoop.conf.Configuration()).delete(target, True)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh shared folder path for this run's own use, removed when the process ends."""
    path = new_work_dir(spark, name)
    atexit.register(_remove, spark, path)
    return path


def save_for_run(df: DataFrame, name: str) -> DataFrame:
    """Writes an intermediate result to the shared folder and reads it back.

    Later steps then start from the files, whichever executors are lost meanwhile.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
