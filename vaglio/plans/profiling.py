"""Profiles of the catalogue: types, counts, distinct values, categories, gaps and copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaglio.functions import casts
from vaglio.functions import features as fx
from vaglio.operators import columns as cols
from vaglio.operators import duplicates, missingness, profile
from vaglio.operators.columns import col
from vaglio.operators.joins import recode
from vaglio.plans.catalogue import (
    cast_column,
    cast_table,
    cast_tracks_of,
    cleaned_artists,
    cleaned_tracks,
    province_codes,
    raw_artists,
    raw_tracks,
)
from vaglio.plans.music import (
    ARTIST_SPARSE_THRESHOLD,
    ROW_ID,
    TRACK_DUPLICATE_IGNORE,
    TRACK_TYPES,
    TRACK_UNUSED_COLUMNS,
)
from vaglio.plans.reports import save_counts
from vaglio.session import run_dir
from vaglio.sources.tables import read_table

INTEGER_SAMPLE = (("year", "long"), ("popularity", "long"), ("n_tokens", "long"))


# ------------------------------------------------------------------- casts


def date_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Artist birth and activity-start dates parsed from text."""
    return raw_artists(spark, source_dir).select(
        ROW_ID, cast_column("birth_date", "date"), cast_column("active_start", "date")
    )


def integer_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track year, popularity and token count parsed as 64-bit integers."""
    tracks = raw_tracks(spark, source_dir)
    return cast_table(tracks.select(ROW_ID, "year", "popularity", "n_tokens"), INTEGER_SAMPLE)


def double_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Artist coordinates parsed as doubles."""
    return raw_artists(spark, source_dir).select(ROW_ID, *[cast_column(c, "double") for c in ("latitude", "longitude")])


def boolean_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track flags parsed as booleans; other text stops the job."""
    return raw_tracks(spark, source_dir).select(
        ROW_ID, *[cast_column(c, "boolean") for c in ("explicit", "modified_popularity")]
    )


def list_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track swear-word lists parsed into arrays; missing or malformed give []."""
    return raw_tracks(spark, source_dir).select(
        ROW_ID, *[cast_column(c, "list") for c in ("swear_IT_words", "swear_EN_words")]
    )


def category_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track language and album type tagged categorical, values unchanged."""
    return raw_tracks(spark, source_dir).select(ROW_ID, *[cast_column(c, "category") for c in ("language", "album_type")])


# ------------------------------------------------------------------ columns


def drop_unused_track_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cast tracks without the seven unused columns; an unknown name would fail."""
    return cols.drop_columns(cast_tracks_of(spark, source_dir), TRACK_UNUSED_COLUMNS)


def numeric_track_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numeric and boolean columns of the cleaned tracks: name, type and position."""
    fields = cols.numeric_fields(cleaned_tracks(spark, source_dir).schema, exclude=[ROW_ID])
    return spark.createDataFrame(
        [(n, t, i + 1) for i, (n, t) in enumerate(fields)], "column_name string, data_type string, position int"
    )


def category_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display labels of the explicit flag and the language."""
    tracks = cleaned_tracks(spark, source_dir)
    return tracks.select(
        ROW_ID,
        fx.category_label(col("explicit"), is_boolean=True).alias("explicit_label"),
        fx.category_label(col("language")).alias("language_label"),
    )


def province_abbreviations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Artist provinces recoded to their codes; names without a code stay as written."""
    artists = raw_artists(spark, source_dir).select(ROW_ID, "province")
    return recode(artists, "province", province_codes(spark, source_dir), "province", "code", "province_abbrev")


# ------------------------------------------------------------------- profiles


def artist_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type and non-missing count of every cleaned artist column, with the row count."""
    return profile.table_profile(cleaned_artists(spark, source_dir), exclude=[ROW_ID])


def track_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct non-missing values of every raw track column, largest first."""
    return profile.distinct_counts(raw_tracks(spark, source_dir), exclude=[ROW_ID])


def track_approx_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct non-missing values of every raw track column."""
    return profile.approx_distinct_counts(raw_tracks(spark, source_dir), exclude=[ROW_ID])


def track_missing_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per cast track column, for columns that have any."""
    return profile.missing_counts(cast_tracks_of(spark, source_dir), exclude=[ROW_ID])


def language_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per raw track language, missing as one NULL group."""
    return profile.value_counts(raw_tracks(spark, source_dir), "language")


def language_track_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language counts with their generic columns renamed for the report: ``language, n_tracks``."""
    return cols.rename_columns(language_counts(spark, source_dir), {"value": "language", "count": "n_tracks"})


def text_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The free-text track columns as text, missing kept missing (ids, names, titles, album fields, lyrics)."""
    names = [n for n, kind in TRACK_TYPES if kind == "string"]
    tracks = raw_tracks(spark, source_dir)
    return tracks.select(col(ROW_ID).alias(ROW_ID), *[casts.to_text(n).alias(n) for n in names])


def track_columns_by_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cast track columns ranked by missing values, most first, then name: ``rank, column_name, n_missing``."""
    counts = profile.table_profile(cast_tracks_of(spark, source_dir), exclude=[ROW_ID])
    counts = counts.select("column_name", (F.col("n_rows") - F.col("non_null")).alias("n_missing"))
    return profile.ranked_report(counts, [F.desc("n_missing"), F.asc("column_name")]).select("rank", "column_name", "n_missing")


def top_provinces(spark: SparkSession, source_dir: str, n: int = 15) -> DataFrame:
    """The most frequent raw artist provinces, missing labelled ``nan``."""
    artists = raw_artists(spark, source_dir)
    return profile.top_values(artists, fx.category_label(col("province")), n)


def first_artists(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first artist records in delivery order, as delivered."""
    return profile.head_rows(read_table(spark, source_dir, "artists"), ROW_ID, n)


def track_sample(spark: SparkSession, source_dir: str, n: int = 5, seed: int = 7) -> DataFrame:
    """A repeatable random sample of track records, as delivered."""
    tracks = read_table(spark, source_dir, "tracks")
    return profile.sample_rows(tracks, ROW_ID, n, seed).select(ROW_ID, "id", "title", "name_artist")


def category_distributions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top values of gender, recoded province, language and the explicit flag on the raw tables.

    Columns: ``field, position, label, count``; missing is labelled ``nan``.
    Each table is scanned once: its fields are unpivoted into ``(field,
    label)`` cells, counted together and ranked within each field.
    """
    artists = raw_artists(spark, source_dir).select(ROW_ID, "gender", "province")
    recoded = recode(artists, "province", province_codes(spark, source_dir), "province", "code", "province_abbrev")
    artist_cells = profile.field_labels(
        recoded,
        {"gender": fx.category_label(col("gender")), "province": fx.category_label(col("province_abbrev"))},
    )
    track_cells = profile.field_labels(
        raw_tracks(spark, source_dir),
        {"language": fx.category_label(col("language")), "explicit": fx.category_label(col("explicit"))},
    )
    limits = {"gender": 5, "province": 15, "language": 10, "explicit": 3}
    return profile.top_values_per_field(artist_cells.unionByName(track_cells), limits)


# --------------------------------------------------------------- missingness


def artist_null_mask(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing flags of every cleaned artist cell."""
    return cols.null_mask(cleaned_artists(spark, source_dir), ROW_ID)


def track_row_missingness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cast track row with gaps: gap count and share of the 45 columns."""
    return missingness.row_missingness(cast_tracks_of(spark, source_dir), ROW_ID)


def most_incomplete_tracks(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The track rows with the highest share of gaps."""
    return missingness.most_incomplete_rows(cast_tracks_of(spark, source_dir), ROW_ID, n)


def sparse_artists(spark: SparkSession, source_dir: str, report_dir: str | None = None) -> DataFrame:
    """Artist rows missing more than half their fields; their count is saved alongside."""
    sparse = missingness.sparse_rows(cleaned_artists(spark, source_dir), ROW_ID, ARTIST_SPARSE_THRESHOLD)
    save_counts(
        sparse.agg(F.count(F.lit(1)).alias("n_sparse_rows")),
        report_dir or run_dir(spark, "sparse-artists"),
        "sparse_artist_count",
    )
    return sparse


# ---------------------------------------------------------------- duplicates


def duplicate_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw track records equal to an earlier record in every column; missing-value tokens count as the text they are."""
    return duplicates.duplicate_rows(read_table(spark, source_dir, "tracks"), ROW_ID)


def duplicate_tracks_ignoring_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw track records equal to an earlier record except for the two word lists."""
    return duplicates.duplicate_rows(read_table(spark, source_dir, "tracks"), ROW_ID, TRACK_DUPLICATE_IGNORE)

