"""Output folders whose content is replaced as a whole, without deleting anything.

Every run writes below a version folder of its own. When all of it is in place, one row in the
folder's list of finished versions makes it the current one. So a run that fails never shows, and
whoever reads the previous version meanwhile keeps its files. Old versions stay until the
folder's owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FINISHED = "finished_versions"


def new_version(folder: str) -> str:
    """A version folder for one run's output, not visible to readers yet."""
    return f"{folder.rstrip('/')}/version-{uuid.uuid4().hex}"


def publish(spark: SparkSession, version: str) -> None:
    """Make a version folder, written completely, the current one."""
    folder, name = version.rsplit("/", 1)
    row = spark.range(1).select(F.lit(name).alias("version"), F.current_timestamp().alias("finished"))
    row.write.mode("append").parquet(f"{folder}/{FINISHED}")


def finished_versions(spark: SparkSession, folder: str) -> DataFrame:
    """``version, finished``: the complete versions of a folder and when they were."""
    return spark.read.schema("version string, finished timestamp").parquet(f"{folder.rstrip('/')}/{FINISHED}")


def current_version(spark: SparkSession, folder: str) -> str:
    """The version folder that was finished last."""
    newest = finished_versions(spark, folder).orderBy(F.desc("finished"), "version").first()
    if newest is None:
        raise FileNotFoundError(f"no finished version in {folder}")
    return f"{folder.rstrip('/')}/{newest['version']}"
