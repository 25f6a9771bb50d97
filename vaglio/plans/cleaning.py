"""The cleaning job: cast the raw catalogue, report on it, prune it and save it.

For tracks the job casts all 45 columns, writes the quality report of the
cast table (before any drop), reports the rows missing more than 30% of their
fields, drops the seven unused columns, screens the numeric columns for
strong correlations, drops the three correlated columns and saves the result
as CSV. For artists it casts the 14 columns and saves them. No row is removed:
sparse rows and copies are reported, not deleted.

The saved CSV files can be read back under the cleaned schemas with
:func:`read_cleaned_tracks` and :func:`read_cleaned_artists`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaglio.operators import missingness, stats
from vaglio.operators.columns import numeric_fields
from vaglio.operators.quality import quality_report, rule_coverage
from vaglio.plans.catalogue import (
    CLEAN_ARTIST_SCHEMA,
    CLEAN_TRACK_SCHEMA,
    cast_tracks_of,
    clean_tracks_table,
    cleaned_artists,
    cleaned_tracks,
    without_unused,
)
from vaglio.plans.music import (
    CORRELATION_THRESHOLD,
    ROW_ID,
    TRACK_DUPLICATE_IGNORE,
    TRACK_SPARSE_THRESHOLD,
    track_rules,
)
from vaglio.plans.quality import save_quality_report
from vaglio.plans.reports import save_and_reload, save_counts, save_report
from vaglio.session import output_dir
from vaglio.sources.csv import read_csv, write_csv
from vaglio.sources.versions import current_version, new_version, publish


def read_cleaned_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned tracks that were saved last in ``folder``, under the cleaned track schema."""
    return read_csv(spark, f"{current_version(spark, folder)}/tracks", CLEAN_TRACK_SCHEMA)


def read_cleaned_artists(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned artists that were saved last in ``folder``, under the cleaned artist schema."""
    return read_csv(spark, f"{current_version(spark, folder)}/artists", CLEAN_ARTIST_SCHEMA)


def _save_csv(table: DataFrame, folder: str, name: str) -> str:
    """Save a table as CSV, in place of what an earlier run saved in ``folder``; return the new files' path."""
    version = new_version(folder)
    write_csv(table, f"{version}/{name}")
    publish(table.sparkSession, version)
    return f"{version}/{name}"


def clean_artists(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """The cleaned artists, saved as CSV in place of those of an earlier run."""
    artists = cleaned_artists(spark, source_dir)
    _save_csv(artists, folder or output_dir(spark, "clean-artists"), "artists")
    return artists


def clean_tracks(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Run the track cleaning job and return the cleaned tracks.

    The raw text is cast once and the cast table is written to the run
    folder; every report then reads that Parquet copy, so the casts are not
    repeated per report and each report's plan starts from a short lineage.

    Writes a new version of ``folder``: the cast table, the quality summary
    and rule coverage of the cast table, the sparse rows at 30% with their
    count, the correlation screen, and the cleaned table as CSV in
    ``tracks``. Once all of it is there it takes the place of the version
    before (see :mod:`vaglio.sources.versions`).
    """
    folder = new_version(folder or output_dir(spark, "clean-tracks"))
    cast = save_and_reload(cast_tracks_of(spark, source_dir), folder, "cast_tracks")

    report = quality_report(cast, track_rules(), ROW_ID, TRACK_DUPLICATE_IGNORE)
    save_quality_report(report, folder, rule_coverage(spark, cast.columns, track_rules(), exclude=[ROW_ID]))

    sparse = missingness.sparse_rows(cast, ROW_ID, TRACK_SPARSE_THRESHOLD)
    save_report(sparse, folder, "sparse_rows")
    save_counts(
        spark.read.parquet(f"{folder}/sparse_rows").agg(F.count(F.lit(1)).alias("n_sparse_tracks")),
        folder,
        "sparse_track_count",
    )

    pruned = without_unused(cast)
    numeric = [n for n, _ in numeric_fields(pruned.schema, exclude=[ROW_ID])]
    save_report(stats.correlated_pairs(pruned, numeric, CORRELATION_THRESHOLD), folder, "correlated_pairs")

    cleaned = clean_tracks_table(cast)
    write_csv(cleaned, f"{folder}/tracks")
    publish(spark, folder)
    return cleaned


def track_csv_round_trip(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Save the cleaned tracks as CSV, in place of earlier ones, and read the files back under the cleaned schema."""
    path = _save_csv(cleaned_tracks(spark, source_dir), folder or output_dir(spark, "track-export"), "tracks")
    return read_csv(spark, path, CLEAN_TRACK_SCHEMA)


def reload_cleaned_artists(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Save the cleaned artists as CSV, as the cleaning job does, and reload them for feature work."""
    path = _save_csv(cleaned_artists(spark, source_dir), folder or output_dir(spark, "artist-export"), "artists")
    return read_csv(spark, path, CLEAN_ARTIST_SCHEMA)
