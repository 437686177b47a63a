"""Tables kept as complete versions next to each other, one of which is published.

A small pointer file names the published version and is replaced by an atomic rename, so
readers see either the old version or the new one, and a run that is stopped while it
writes leaves the published table as it was.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from vatlens.session import work_folder
from vatlens.sources import files

# A plain name, since Spark skips names that start with "_" or ".".
POINTER = "current_version"


def current_version(spark: SparkSession, table: str) -> str | None:
    """The folder of the published version; none before the first one."""
    pointer = os.path.join(table, POINTER)
    if not files.exists(spark, pointer):
        return None
    return os.path.join(table, files.head(spark, pointer, 1024).decode().strip())


def new_version(spark: SparkSession, table: str) -> str:
    """A new folder name for the next version of ``table``."""
    return os.path.join(table, os.path.basename(work_folder(spark, "v")))


def publish_version(spark: SparkSession, table: str, version: str) -> None:
    """Make ``version``, a finished folder from :func:`new_version`, the one that readers get."""
    staged = work_folder(spark, "pointer")
    files.write_text_file(spark, staged, os.path.basename(version))
    files.move_into_place(spark, staged, os.path.join(table, POINTER))
