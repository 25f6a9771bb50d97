"""Saving the side reports a job produces next to its main output.

A job such as the cleaning job hands back its main table and also produces
reports (a quality summary, sparse rows, a correlation screen, counts). Each
report is written as a Parquet table in the job's run folder, so a team can
read them back without recomputing anything; counts are logged as well.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("vaglio")


def save_report(df: DataFrame, folder: str, name: str) -> str:
    """Write one report as Parquet below ``folder`` and return its path.

    An existing report of that name is an error: nothing already on disk is
    replaced.
    """
    path = f"{folder.rstrip('/')}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return path


def save_counts(df: DataFrame, folder: str, name: str) -> dict:
    """Save a one-row DataFrame of counts, log it, and return it as a dict.

    The counts are computed once, by the write; the dict is read back from
    the saved file.
    """
    path = save_report(df, folder, name)
    row = df.sparkSession.read.parquet(path).first()
    values = row.asDict() if row is not None else {}
    log.info("%s: %s", name, values)
    return values


def save_and_reload(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``folder`` and return the table read back.

    Used where several reports read the same expensive table: it is computed
    once, and each report starts from the saved copy, so a lost executor
    re-reads files instead of recomputing the whole lineage.
    """
    path = save_report(df, folder, name)
    return df.sparkSession.read.parquet(path)
