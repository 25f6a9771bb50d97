"""Cleaning deliveries as they land, with Structured Streaming.

A catalogue that keeps growing arrives as new Parquet files in a landing
folder. Instead of re-cleaning the whole catalogue, a file stream picks up only
the files it has not seen, applies the same casts and column drops as the batch
cleaning job, and appends the result to the cleaned table. The stream's
checkpoint records which files are done, so a restarted or failed run resumes
where it stopped and never cleans a file twice.

The cleaning is stateless (one row in, one row out), so no watermark or state
store is needed and every micro-batch is as parallel as its files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vaglio.plans.catalogue import (
    RAW_ARTIST_SCHEMA,
    RAW_TRACK_SCHEMA,
    cast_artists,
    cast_tracks,
    clean_tracks_table,
)
from vaglio.session import shared_dir
from vaglio.sources.tables import null_na_tokens

_RAW_SCHEMAS = {"tracks": RAW_TRACK_SCHEMA, "artists": RAW_ARTIST_SCHEMA}


def _cleaned(table: str, raw: DataFrame) -> DataFrame:
    if table == "tracks":
        return clean_tracks_table(cast_tracks(raw))
    return cast_artists(raw)


def delivery_stream(spark: SparkSession, landing_dir: str, table: str, max_files_per_batch: int = 1000) -> DataFrame:
    """A streaming DataFrame of the cleaned rows of every Parquet file landing in ``landing_dir``.

    ``table`` is ``tracks`` or ``artists``; the files must have the raw
    schema of that table. Each micro-batch reads at most
    ``max_files_per_batch`` new files.
    """
    if table not in _RAW_SCHEMAS:
        raise ValueError(f"unknown table {table!r}; expected one of {sorted(_RAW_SCHEMAS)}")
    raw = (
        spark.readStream.schema(_RAW_SCHEMAS[table])
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(landing_dir)
    )
    return _cleaned(table, null_na_tokens(raw))


def default_checkpoint(spark: SparkSession, table: str, output_dir: str) -> str:
    """The stream's checkpoint below the shared folder; fixed per table and output so reruns resume."""
    tag = hashlib.sha1(output_dir.encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/vaglio/streams/{table}-{tag}"


def clean_deliveries(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    output_dir: str,
    checkpoint_dir: str | None = None,
    *,
    until_caught_up: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start cleaning the files landing in ``landing_dir`` into Parquet at ``output_dir``.

    With ``until_caught_up`` the stream processes every file present and
    stops (a scheduled job); otherwise it keeps running and looks for new
    files every ``interval``. The returned query can be awaited or stopped.
    """
    checkpoint = checkpoint_dir or default_checkpoint(spark, table, output_dir)
    writer = (
        delivery_stream(spark, landing_dir, table)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .queryName(f"clean_{table}_deliveries")
    )
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime=interval)
    return writer.start(output_dir)
