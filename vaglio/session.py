"""Where jobs put the files they write for themselves.

Jobs that must write intermediate or exported files (a CSV export that is read
back, a table that cuts a long lineage) write them below the shared folder that
the cluster names in ``spark.checkpoint.dir``. Each run takes a fresh, uniquely
named sub-folder, so runs never overwrite each other and nothing outside the
run's own folder is touched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, also registered for ``DataFrame.checkpoint()``.

    Read from the ``spark.checkpoint.dir`` setting, or from the folder already
    given to the SparkContext. A cluster must name one, since every executor
    has to reach the files; only a local session (a single machine) falls
    back to a folder below its warehouse directory, which is then registered
    as the checkpoint folder so that ``DataFrame.checkpoint()`` works as well.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on storage that every executor can reach")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    folder = f"{warehouse}/_vaglio_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job that writes files, below :func:`shared_dir`."""
    return f"{shared_dir(spark)}/vaglio/{name}-{uuid.uuid4().hex}"


def output_dir(spark: SparkSession, name: str) -> str:
    """Where a job keeps the versions of its output unless told otherwise: one folder for all runs, below :func:`shared_dir`."""
    return f"{shared_dir(spark)}/vaglio/{name}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved in the shared checkpoint folder (``DataFrame.checkpoint``).

    For a narrow intermediate that several later steps read: they read the
    saved rows instead of recomputing them, and a lost executor costs a
    re-read rather than a recomputation of the whole lineage.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
