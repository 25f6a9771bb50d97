"""Reading the catalogue and casting it: the tables every job starts from.

The raw tables arrive as text. :func:`raw_tracks` and :func:`raw_artists` read
them with missing-value tokens turned into NULL; :func:`cast_tracks` and
:func:`cast_artists` apply the whole cast plan in a single projection;
:func:`cleaned_tracks` and :func:`cleaned_artists` are the tables the cleaning
job saves. All of them are lazy, so Spark prunes the columns a report does not
read straight out of the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from vaglio.functions import casts
from vaglio.functions.sql import ident
from vaglio.operators.columns import drop_columns
from vaglio.plans.music import (
    ARTIST_TYPES,
    ROW_ID,
    TRACK_CORRELATED_COLUMNS,
    TRACK_TYPES,
    TRACK_UNUSED_COLUMNS,
)
from vaglio.sources.csv import read_csv
from vaglio.sources.tables import null_na_tokens, read_table

_SPARK_TYPES = {
    "string": StringType(),
    "category": StringType(),
    "date": DateType(),
    "long": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "list": ArrayType(StringType()),
}


def raw_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A delivered table with every exact missing-value token in its text columns set to NULL."""
    return null_na_tokens(read_table(spark, source_dir, name))


def raw_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw tracks: ``row_id`` and 45 text columns, missing tokens as NULL."""
    return raw_table(spark, source_dir, "tracks")


def raw_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw artists: ``row_id`` and 14 text columns, missing tokens as NULL."""
    return raw_table(spark, source_dir, "artists")


def province_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The province code list, read as delivered: a code such as ``NA`` is a code, not a gap."""
    return read_table(spark, source_dir, "province_codes")


def _parsed(name: str) -> str:
    return f"_number_{name}"


def cast_sql(name: str, kind: str, parsed: str | None = None, strict: bool = True) -> str:
    """SQL text casting one raw text column to its catalogue type.

    For integer and double columns, ``parsed`` may name a column that
    already holds :func:`~vaglio.functions.casts.number_text_sql` or
    :func:`~vaglio.functions.casts.double_text_sql` of the text. Without
    ``strict``, text that would stop the job gives NULL.
    """
    if kind == "date":
        return casts.date_sql(name)
    if kind == "long":
        return casts.whole_to_long_sql(ident(parsed), name, strict) if parsed else casts.long_sql(name, strict)
    if kind == "double":
        return casts.double_sql(name, ident(parsed) if parsed else None)
    if kind == "boolean":
        return casts.boolean_sql(name, strict)
    if kind == "list":
        return casts.list_sql(name)
    return casts.text_sql(name)


def cast_column(name: str, kind: str) -> Column:
    """The cast of one raw text column to its catalogue type, as a Column."""
    if kind == "category":
        return casts.to_category(name)
    return F.expr(cast_sql(name, kind)).alias(name)


def cast_table(
    raw: DataFrame, types: tuple[tuple[str, str], ...], strict: bool = True, keep: tuple[str, ...] = ()
) -> DataFrame:
    """``row_id`` and every typed column of ``types``, cast in two projections.

    The first parses integer text into decimals and decimal text into
    doubles once; the second turns them into integers and finite doubles and
    casts everything else, so every downstream expression
    stays small. Categorical columns are tagged in the schema metadata.
    The columns ``keep`` pass unchanged; without ``strict``, text that would
    stop the job gives NULL.
    """
    first_pass = {"long": casts.number_text_sql, "double": casts.double_text_sql}
    parsed = [f"{first_pass[k](n)} AS {ident(_parsed(n))}" for n, k in types if k in first_pass]
    if parsed:
        raw = raw.selectExpr("*", *parsed)
    typed = raw.selectExpr(
        ident(ROW_ID),
        *map(ident, keep),
        *[f"{cast_sql(n, k, _parsed(n) if k in first_pass else None, strict)} AS {ident(n)}" for n, k in types],
    )
    for n, k in types:
        if k == "category":
            typed = typed.withMetadata(n, {casts.CATEGORICAL_KEY: True})
    return typed


def cast_tracks(raw: DataFrame) -> DataFrame:
    """Tracks with all 45 columns cast; no row or column removed."""
    return cast_table(raw, TRACK_TYPES)


def cast_artists(raw: DataFrame) -> DataFrame:
    """Artists with all 14 columns cast; no row removed. This is the cleaned artist table."""
    return cast_table(raw, ARTIST_TYPES)


def without_unused(tracks: DataFrame) -> DataFrame:
    """Cast tracks minus the seven unused or redundant columns."""
    return drop_columns(tracks, TRACK_UNUSED_COLUMNS)


def clean_tracks_table(tracks: DataFrame) -> DataFrame:
    """Cast tracks minus the ten columns cleaning drops: the table the cleaning job saves."""
    return drop_columns(without_unused(tracks), TRACK_CORRELATED_COLUMNS)


def cast_tracks_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 45 track columns cast, read from ``source_dir``."""
    return cast_tracks(raw_tracks(spark, source_dir))


def cleaned_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned tracks (35 columns and ``row_id``), read from ``source_dir``."""
    return clean_tracks_table(cast_tracks_of(spark, source_dir))


def cleaned_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned artists (14 columns and ``row_id``), read from ``source_dir``."""
    return cast_artists(raw_artists(spark, source_dir))


def schema_of(types: tuple[tuple[str, str], ...], drop: tuple[str, ...] = ()) -> StructType:
    """The Spark schema of a cast table: ``row_id`` and the typed columns not in ``drop``."""
    fields = [StructField(ROW_ID, LongType(), True)]
    fields += [StructField(n, _SPARK_TYPES[k], True) for n, k in types if n not in drop]
    return StructType(fields)


def raw_schema(types: tuple[tuple[str, str], ...]) -> StructType:
    """The Spark schema of a raw delivery: ``row_id`` and every column as text."""
    return StructType([StructField(ROW_ID, LongType(), True)] + [StructField(n, StringType(), True) for n, _ in types])


CLEAN_TRACK_SCHEMA = schema_of(TRACK_TYPES, TRACK_UNUSED_COLUMNS + TRACK_CORRELATED_COLUMNS)
CLEAN_ARTIST_SCHEMA = schema_of(ARTIST_TYPES)
RAW_TRACK_SCHEMA = raw_schema(TRACK_TYPES)
RAW_ARTIST_SCHEMA = raw_schema(ARTIST_TYPES)



def read_track_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw track export: comma-separated, header, quoted lyrics spanning lines.

    Every column but ``row_id`` is text; exact missing-value tokens become NULL
    and every other field is kept byte for byte.
    """
    return read_csv(spark, path, RAW_TRACK_SCHEMA, sep=",", multiline=True)


def read_artist_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw artist export: semicolon-separated with a header.

    Every column but ``row_id`` is text; exact missing-value tokens become NULL
    and every other field is kept byte for byte.
    """
    return read_csv(spark, path, RAW_ARTIST_SCHEMA, sep=";", multiline=True)
