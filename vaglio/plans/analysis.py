"""Analyses of the cleaned catalogue: correlations, skew, regions, genders, seasons
and the reach of sparse artist records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaglio.functions import features as fx
from vaglio.operators import groups, missingness, stats
from vaglio.operators.columns import col, numeric_fields
from vaglio.operators.joins import rows_with_key_in
from vaglio.plans.catalogue import cast_tracks_of, cleaned_artists, cleaned_tracks, without_unused
from vaglio.plans.features import collaboration_rates
from vaglio.plans.music import ARTIST_SPARSE_THRESHOLD, CORRELATION_THRESHOLD, ROW_ID
from vaglio.plans.reports import save_counts
from vaglio.session import run_dir


def screened_tracks(spark: SparkSession, source_dir: str) -> tuple[DataFrame, list[str]]:
    """Cast tracks after the seven unused columns are dropped, and their numeric columns."""
    tracks = without_unused(cast_tracks_of(spark, source_dir))
    return tracks, [n for n, _ in numeric_fields(tracks.schema, exclude=[ROW_ID])]


def track_correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of the 27 numeric and boolean track columns."""
    tracks, numeric = screened_tracks(spark, source_dir)
    return stats.correlation_matrix(tracks, numeric)


def track_correlated_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numeric track column pairs with ``|r| > 0.8``, each pair once in table order."""
    tracks, numeric = screened_tracks(spark, source_dir)
    return stats.correlated_pairs(tracks, numeric, CORRELATION_THRESHOLD)


def top_artists_by_tracks(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The artist keys with the most tracks and their share of all tracks."""
    tracks = cleaned_tracks(spark, source_dir).select("id_artist")
    return groups.top_keys(tracks, "id_artist", n).select(
        "position", "id_artist", F.col("n_rows").alias("n_tracks"), "share"
    )


def first_record_per_artist(artists: DataFrame) -> DataFrame:
    """One artist row per ``id_author``: the one with the smallest ``row_id``.

    ``min_by`` keeps a single row per key through a partial aggregate, so a
    key delivered many times is reduced inside each task.
    """
    kept = artists.groupBy("id_author").agg(F.min_by(F.struct(*[col(c) for c in artists.columns]), col(ROW_ID)).alias("_r"))
    return kept.select("_r.*")


def tracks_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tracks and distinct artists per artist region; unknown artists in the NULL region.

    Tracks are counted per artist key first (a partial aggregate, so a key
    holding a large share of the tracks is reduced inside each task), and only
    those per-key counts meet the artists.
    """
    artists = first_record_per_artist(cleaned_artists(spark, source_dir).select(ROW_ID, "id_author", "region"))
    per_key = cleaned_tracks(spark, source_dir).groupBy("id_artist").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_key.join(
        artists.select(F.col("id_author").alias("_key"), "region"), F.col("id_artist") == F.col("_key"), "left"
    )
    return joined.groupBy("region").agg(
        F.sum("_n").cast("long").alias("n_tracks"), F.count("id_artist").alias("n_artists")
    )


def collab_rate_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Artist rows and their mean collaboration rate per gender (NULL its own group)."""
    artists = cleaned_artists(spark, source_dir).select(ROW_ID, "id_author", "gender")
    rated = collaboration_rates(artists, cleaned_tracks(spark, source_dir))
    return rated.groupBy("gender").agg(
        F.count(F.lit(1)).alias("n_artists"), F.avg("artist_collab_rate").alias("avg_collab_rate")
    )


def popularity_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track count, mean popularity and explicit share per release season."""
    tracks = cleaned_tracks(spark, source_dir)
    seasons = tracks.select(
        fx.release_season(col("month")).alias("release_season"), col("popularity"), col("explicit")
    )
    return seasons.groupBy("release_season").agg(
        F.count(F.lit(1)).alias("n_tracks"),
        F.avg("popularity").alias("avg_popularity"),
        F.try_divide(F.count_if(col("explicit")), F.count(col("explicit")).cast("double")).alias("explicit_share"),
    )


def sparse_artist_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned artist rows missing more than half of their 14 fields, with their key."""
    artists = cleaned_artists(spark, source_dir)
    share = missingness.missing_share(artists, ROW_ID)
    return artists.where(share > F.lit(ARTIST_SPARSE_THRESHOLD)).select(ROW_ID, "id_author")


def sparse_artist_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct non-missing artist keys of the sparse artist rows."""
    return groups.distinct_values(sparse_artist_rows(spark, source_dir), "id_author")


def tracks_of_sparse_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned track rows whose artist key belongs to a sparse artist row."""
    tracks = cleaned_tracks(spark, source_dir).select(ROW_ID, "id_artist")
    return rows_with_key_in(tracks, sparse_artist_rows(spark, source_dir), "id_artist", "id_author")


def sparse_artist_impact(spark: SparkSession, source_dir: str, report_dir: str | None = None) -> DataFrame:
    """The tracks that belong to sparse artists; the two counts are saved alongside.

    Nothing is deleted: the report shows what removing sparse artists would cost.
    """
    save_counts(cascade_counts(spark, source_dir), report_dir or run_dir(spark, "sparse-artist-impact"), "counts")
    return tracks_of_sparse_artists(spark, source_dir)


def cascade_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: distinct sparse artist keys and the track rows that carry them."""
    keys = sparse_artist_rows(spark, source_dir).where(F.col("id_author").isNotNull()).agg(
        F.count_distinct("id_author").alias("n_artist_keys")
    )
    hit = tracks_of_sparse_artists(spark, source_dir).agg(F.count(F.lit(1)).alias("n_tracks"))
    return keys.crossJoin(hit)
