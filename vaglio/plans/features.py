"""Feature engineering on the cleaned catalogue.

Tracks gain seven features, in this order: swear ratio, aggressiveness,
relative popularity, the artist's age at release, release season,
collaboration flag and song age. Artists gain starting age, age, birth year
and collaboration rate. Every feature that is fitted or ranked over tracks
(aggressiveness, relative popularity) is computed over the track rows before
the artist join, so repeated artist records cannot weigh on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaglio.functions import features as fx
from vaglio.operators import groups, joins, stats
from vaglio.operators.columns import col, drop_columns_if_exists, select_columns
from vaglio.operators.profile import table_profile
from vaglio.plans.catalogue import cleaned_artists, cleaned_tracks
from vaglio.plans.music import AGGRESSIVENESS_INPUTS, CATALOGUE_AS_OF, ROW_ID, STANDARDIZED_AUDIO

TRACK_FEATURES = (
    "swear_ratio",
    "aggressiveness",
    "relative_popularity",
    "artist_age_at_release",
    "release_season",
    "has_collaboration",
    "song_age",
)


# ---------------------------------------------------------------- track features


def with_swear_ratio(tracks: DataFrame) -> DataFrame:
    return tracks.withColumn("swear_ratio", fx.swear_ratio(col("swear_IT"), col("swear_EN"), col("n_tokens")))


def with_aggressiveness(tracks: DataFrame) -> DataFrame:
    """Add ``aggressiveness``: the six standardized inputs, each weighted 1/6, summed.

    Needs ``swear_ratio``. NULL when any input is NULL.
    """
    scored_names = [f"_z_{c}" for c in AGGRESSIVENESS_INPUTS]
    scored = stats.standardize(tracks, AGGRESSIVENESS_INPUTS, output_names=scored_names)
    total = None
    for name in scored_names:
        term = F.lit(1.0 / 6.0) * F.col(name)
        total = term if total is None else total + term
    return scored.withColumn("aggressiveness", total).drop(*scored_names)


def with_relative_popularity(tracks: DataFrame) -> DataFrame:
    """Add the dense rank of ``popularity`` among tracks of the same ``name_artist``, 1 the most popular."""
    return groups.dense_rank_within(tracks, "name_artist", "popularity", "relative_popularity", spread_by=ROW_ID)


def artist_birth_years(artists: DataFrame) -> DataFrame:
    return artists.select(col("id_author"), fx.birth_year(col("birth_date")).alias("birth_year"))


def with_birth_year_of_artist(tracks: DataFrame, artists: DataFrame, null_safe: bool = True) -> DataFrame:
    """Left-join each track to its artists' ``birth_year``; with ``null_safe``, NULL keys match NULL keys."""
    return joins.lookup_join(tracks, artist_birth_years(artists), "id_artist", "id_author", ["birth_year"], null_safe=null_safe)


def with_artist_age_at_release(tracks: DataFrame, artists: DataFrame, null_safe: bool = True) -> DataFrame:
    """Add ``year - birth_year`` of the joined artist; the helper column is dropped."""
    joined = with_birth_year_of_artist(tracks, artists, null_safe)
    return drop_columns_if_exists(
        joined.withColumn("artist_age_at_release", col("year") - col("birth_year")), ["birth_year", "id_author"]
    )


def with_calendar_features(tracks: DataFrame, as_of: dt.date | None) -> DataFrame:
    return tracks.withColumns(
        {
            "release_season": fx.release_season(col("month")),
            "has_collaboration": fx.has_collaboration(col("featured_artists")),
            "song_age": fx.song_age(col("year"), as_of),
        }
    )


def add_track_features(tracks: DataFrame, artists: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """The cleaned tracks with the seven features appended, in feature order.

    One row per track and matching artist row: a key held by two artist
    records gives two rows, a track without a match or without a key one row.

    The two joins on skewed keys (the popularity ranks on artist name and
    popularity, the birth years on artist key) run on narrow key rows only;
    their results are joined back to the full track rows once, on the unique
    ``row_id``, so the wide rows (lyrics included) move at most once and
    never by a skewed key.
    """
    base = tracks.columns
    per_track = with_aggressiveness(with_swear_ratio(tracks))
    keys = tracks.select(col(ROW_ID).alias(ROW_ID), col("name_artist"), col("popularity"), col("id_artist"), col("year"))
    ranked = with_relative_popularity(keys)
    keyed = with_artist_age_at_release(ranked, artists, null_safe=False).select(
        col(ROW_ID).alias("_row"), "relative_popularity", "artist_age_at_release"
    )
    joined = per_track.join(keyed, per_track[ROW_ID] == keyed["_row"], "inner").drop("_row")
    out = with_calendar_features(joined, as_of)
    return out.select(*[col(c) for c in base], *[col(c) for c in TRACK_FEATURES])


# --------------------------------------------------------------- artist features


def collaboration_stats(tracks: DataFrame) -> DataFrame:
    """Per artist key: tracks with a guest, all tracks, and their share."""
    flagged = tracks.select(col("id_artist"), fx.has_collaboration(col("featured_artists")).alias("_guest"))
    return groups.group_rate(flagged, "id_artist", "_guest", "n_collab_tracks", "n_total_tracks", "collab_rate")


def collaboration_rates(artists: DataFrame, tracks: DataFrame) -> DataFrame:
    """Every artist row with its collaboration counts and rate; 0 for an artist without tracks.

    The per-key counts are aggregated before the join, so the join sees one
    row per key instead of every track.
    """
    attached = joins.aggregate_join(artists, collaboration_stats(tracks), "id_author", "id_artist")
    return attached.withColumns(
        {
            "n_collab_tracks": fx.fill_missing(col("n_collab_tracks"), 0).cast("long"),
            "n_total_tracks": fx.fill_missing(col("n_total_tracks"), 0).cast("long"),
            "artist_collab_rate": fx.fill_missing(col("collab_rate"), 0.0).cast("double"),
        }
    ).drop("collab_rate")


def add_artist_features(artists: DataFrame, tracks: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """The cleaned artists with starting age, age, birth year and collaboration rate."""
    base = artists.columns
    rated = collaboration_rates(artists, tracks)
    return rated.select(
        *[col(c) for c in base],
        fx.starting_age(col("active_start"), col("birth_date")).alias("starting_age"),
        fx.artist_age(col("birth_date"), as_of).alias("artist_age"),
        fx.birth_year(col("birth_date")).alias("birth_year"),
        col("artist_collab_rate"),
    )


# ---------------------------------------------------------------- catalogue jobs


def swear_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per track: (Italian + English swear words) / tokens."""
    return with_swear_ratio(cleaned_tracks(spark, source_dir)).select(ROW_ID, "swear_ratio")


def aggressiveness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per track: the aggressiveness score."""
    tracks = with_swear_ratio(cleaned_tracks(spark, source_dir))
    return with_aggressiveness(tracks).select(ROW_ID, "aggressiveness")


def standardized_audio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per track: z-scores of five audio measures (population deviation)."""
    tracks = cleaned_tracks(spark, source_dir).select(ROW_ID, *STANDARDIZED_AUDIO)
    return stats.standardize(tracks, STANDARDIZED_AUDIO).select(ROW_ID, *[f"z_{c}" for c in STANDARDIZED_AUDIO])


def relative_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per track: dense popularity rank within its artist name."""
    tracks = cleaned_tracks(spark, source_dir).select(ROW_ID, "name_artist", "popularity")
    return with_relative_popularity(tracks).select(ROW_ID, "relative_popularity")


def birth_year_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per track and matching artist row: the artist's birth year."""
    tracks = cleaned_tracks(spark, source_dir).select(ROW_ID, "id_artist")
    return with_birth_year_of_artist(tracks, cleaned_artists(spark, source_dir)).select(
        ROW_ID, "id_artist", "birth_year"
    )


def birth_year_helper_dropped(spark: SparkSession, source_dir: str) -> DataFrame:
    """The birth-year lookup with the helper columns dropped where present.

    Names match exactly: ``birth_year`` goes, while ``birth_date`` (absent)
    and ``Row_ID`` (not the same name as ``row_id``) are skipped.
    """
    return drop_columns_if_exists(birth_year_lookup(spark, source_dir), ["birth_year", "birth_date", "Row_ID"])


def artist_age_at_release(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per track and matching artist row: release year minus the artist's birth year."""
    tracks = cleaned_tracks(spark, source_dir).select(ROW_ID, "id_artist", "year")
    return with_artist_age_at_release(tracks, cleaned_artists(spark, source_dir)).select(
        ROW_ID, "artist_age_at_release"
    )


def release_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per track: season of the release month."""
    return cleaned_tracks(spark, source_dir).select(ROW_ID, fx.release_season(col("month")).alias("release_season"))


def has_collaboration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per track: 1 when a guest artist is named, else 0."""
    return cleaned_tracks(spark, source_dir).select(
        ROW_ID, fx.has_collaboration(col("featured_artists")).alias("has_collaboration")
    )


def song_age(spark: SparkSession, source_dir: str, as_of: dt.date | None = CATALOGUE_AS_OF) -> DataFrame:
    """Per track: years since release as of ``as_of``."""
    return cleaned_tracks(spark, source_dir).select(ROW_ID, fx.song_age(col("year"), as_of).alias("song_age"))


def starting_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per artist row: age in years when activity started."""
    return cleaned_artists(spark, source_dir).select(
        ROW_ID, fx.starting_age(col("active_start"), col("birth_date")).alias("starting_age")
    )


def birth_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per artist row: year of birth."""
    return cleaned_artists(spark, source_dir).select(ROW_ID, fx.birth_year(col("birth_date")).alias("birth_year"))


def artist_age(spark: SparkSession, source_dir: str, as_of: dt.date | None = CATALOGUE_AS_OF) -> DataFrame:
    """Per artist row: age in whole years as of the ``as_of`` year."""
    return cleaned_artists(spark, source_dir).select(
        ROW_ID, fx.artist_age(col("birth_date"), as_of).alias("artist_age")
    )


def age_at_release_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned track columns the age-at-release feature reads: ``row_id, id_artist, year``."""
    return select_columns(cleaned_tracks(spark, source_dir), [ROW_ID, "id_artist", "year"])


def filled_collaboration_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every artist row with its per-key track statistics, zero where the artist has no tracks."""
    attached = collaboration_stats_of_artists(spark, source_dir)
    return attached.select(
        ROW_ID,
        "id_author",
        fx.fill_missing(col("n_collab_tracks"), 0).cast("long").alias("n_collab_tracks"),
        fx.fill_missing(col("n_total_tracks"), 0).cast("long").alias("n_total_tracks"),
        fx.fill_missing(col("collab_rate"), 0.0).cast("double").alias("collab_rate"),
    )


def collaboration_by_artist_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per track artist key: tracks with a guest, all tracks and their ratio."""
    return collaboration_stats(cleaned_tracks(spark, source_dir)).select(
        "id_artist", "n_collab_tracks", "n_total_tracks", "collab_rate"
    )


def collaboration_stats_of_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every artist row with its per-key track statistics; NULL for artists without tracks."""
    artists = cleaned_artists(spark, source_dir).select(ROW_ID, "id_author")
    stats_ = collaboration_stats(cleaned_tracks(spark, source_dir))
    return joins.aggregate_join(artists, stats_, "id_author", "id_artist").select(
        ROW_ID, "id_author", "n_collab_tracks", "n_total_tracks", "collab_rate"
    )


def artist_collab_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every artist row with its collaboration counts and rate (0 without tracks)."""
    artists = cleaned_artists(spark, source_dir).select(ROW_ID, "id_author")
    return collaboration_rates(artists, cleaned_tracks(spark, source_dir)).select(
        ROW_ID, "id_author", "n_collab_tracks", "n_total_tracks", "artist_collab_rate"
    )


def track_features(spark: SparkSession, source_dir: str, as_of: dt.date | None = CATALOGUE_AS_OF) -> DataFrame:
    """The cleaned tracks with all seven features."""
    return add_track_features(cleaned_tracks(spark, source_dir), cleaned_artists(spark, source_dir), as_of)


def artist_features(spark: SparkSession, source_dir: str, as_of: dt.date | None = CATALOGUE_AS_OF) -> DataFrame:
    """The cleaned artists with their four features."""
    return add_artist_features(cleaned_artists(spark, source_dir), cleaned_tracks(spark, source_dir), as_of)


def added_track_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of the columns the feature job adds to the tracks: name, type, non-missing count."""
    before = set(cleaned_tracks(spark, source_dir).columns)
    featured = track_features(spark, source_dir)
    added = [c for c in featured.columns if c not in before]
    return table_profile(featured.select(*added)).select("column_name", "data_type", "non_null")
