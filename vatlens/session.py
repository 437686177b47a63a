"""Session-level helpers: the shared work folder and tables stored in it."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a local master without the setting, a fresh folder is created and set,
    as a test session would; on a cluster the setting is required, because a
    machine-local folder is not visible to other executors."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="vatlens-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder of the shared checkpoint folder for one job run."""
    base = checkpoint_folder(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def temporary_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder in the shared checkpoint folder, removed when the application ends."""
    path = work_folder(spark, name)
    folder, files = _file_system(spark, path)
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return path


@contextmanager
def open_folders(spark: SparkSession) -> Iterator[None]:
    """Tables written within, in a folder per value, have up to 20 folders open in each task, whose
    rows are then not sorted in memory first."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "20")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def stored(df: DataFrame, name: str = "table", partition_by: str | None = None) -> tuple[DataFrame, str]:
    """``df`` written as a Parquet table in a new folder of the shared checkpoint folder
    and read back, with the folder's path. The folder is removed when the application
    ends, or earlier by :func:`discard`."""
    spark = df.sparkSession
    path = work_folder(spark, name)
    folder, files = _file_system(spark, path)
    writer = df.write.mode("overwrite")
    if partition_by:
        with open_folders(spark):
            writer.partitionBy(partition_by).parquet(path)
    else:
        writer.parquet(path)
    files.deleteOnExit(folder)
    table = spark.read.schema(df.schema).parquet(path)
    return (table.select(*df.columns) if partition_by else table), path


def _file_system(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`stored` made in this run and that no later job reads."""
    folder, files = _file_system(spark, path)
    files.delete(folder, True)


def materialized(df: DataFrame, name: str = "table", partition_by: str | None = None) -> DataFrame:
    """``df`` as a stored table: its lineage ends here, later jobs reuse the stored rows,
    and the planner sees the table's real size. With ``partition_by`` the table is stored
    in one folder per value, so a filter on that column reads only its folders."""
    return stored(df, name, partition_by)[0]
