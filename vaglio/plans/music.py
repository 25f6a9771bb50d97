"""What is specific to the music catalogue: column types, rules and constants."""

from __future__ import annotations

import datetime as dt

from vaglio.operators.quality import DateRange, InSet, NumericRange

# Reference date of the catalogue reports: ages and "too young" dates are
# measured against it instead of the clock, so reports are repeatable.
CATALOGUE_AS_OF = dt.date(2025, 6, 30)

ROW_ID = "row_id"

# Column types of the raw track delivery, in delivery order.
TRACK_TYPES: tuple[tuple[str, str], ...] = (
    ("id", "string"),
    ("id_artist", "string"),
    ("name_artist", "string"),
    ("full_title", "string"),
    ("title", "string"),
    ("featured_artists", "string"),
    ("primary_artist", "string"),
    ("album", "string"),
    ("album_name", "string"),
    ("id_album", "string"),
    ("album_image", "string"),
    ("album_type", "category"),
    ("album_release_date", "date"),
    ("year", "long"),
    ("month", "long"),
    ("day", "long"),
    ("disc_number", "long"),
    ("track_number", "long"),
    ("duration_ms", "long"),
    ("explicit", "boolean"),
    ("modified_popularity", "boolean"),
    ("popularity", "long"),
    ("stats_pageviews", "long"),
    ("language", "category"),
    ("lyrics", "string"),
    ("n_sentences", "long"),
    ("n_tokens", "long"),
    ("tokens_per_sent", "double"),
    ("char_per_tok", "double"),
    ("lexical_density", "double"),
    ("avg_token_per_clause", "double"),
    ("swear_IT", "long"),
    ("swear_EN", "long"),
    ("swear_IT_words", "list"),
    ("swear_EN_words", "list"),
    ("bpm", "double"),
    ("centroid", "double"),
    ("rolloff", "double"),
    ("flux", "double"),
    ("rms", "double"),
    ("zcr", "double"),
    ("flatness", "double"),
    ("spectral_complexity", "double"),
    ("pitch", "double"),
    ("loudness", "double"),
)

# Column types of the raw artist delivery, in delivery order.
ARTIST_TYPES: tuple[tuple[str, str], ...] = (
    ("id_author", "string"),
    ("name", "string"),
    ("gender", "category"),
    ("birth_date", "date"),
    ("birth_place", "string"),
    ("nationality", "category"),
    ("description", "string"),
    ("active_start", "date"),
    ("active_end", "date"),
    ("province", "category"),
    ("region", "category"),
    ("country", "category"),
    ("latitude", "double"),
    ("longitude", "double"),
)

# Track columns that cleaning drops: first the unused or redundant ones,
# then the ones strongly correlated with a column that stays.
TRACK_UNUSED_COLUMNS = ("id", "full_title", "primary_artist", "album", "album_image", "id_album", "modified_popularity")
TRACK_CORRELATED_COLUMNS = ("n_sentences", "zcr", "rms")

# Word-list columns left out when comparing track records for duplicates.
TRACK_DUPLICATE_IGNORE = ("swear_IT_words", "swear_EN_words")

# Share of missing fields above which a row is reported as sparse.
TRACK_SPARSE_THRESHOLD = 0.3
ARTIST_SPARSE_THRESHOLD = 0.5

# Correlation magnitude above which two numeric columns are reported.
CORRELATION_THRESHOLD = 0.8

# The 20 Italian regions under their Italian names.
ITALIAN_REGIONS = (
    "Piemonte",
    "Abruzzo",
    "Toscana",
    "Molise",
    "Emilia-Romagna",
    "Veneto",
    "Friuli-Venezia-Giulia",
    "Lombardia",
    "Valle d'Aosta",
    "Liguria",
    "Marche",
    "Lazio",
    "Umbria",
    "Campania",
    "Sardegna",
    "Sicilia",
    "Calabria",
    "Puglia",
    "Basilicata",
    "Trentino Alto Adige",
)

# Language codes accepted for a track.
LANGUAGE_CODES = (
    "aa", "bg", "ca", "chr", "co", "cs", "cy", "da", "de", "en", "eo", "es", "et", "eu", "fr", "gl", "ia", "it",
    "la", "lt", "mt", "nl", "no", "pl", "pt", "qu", "rm", "ro", "ru", "rw", "sco", "sq", "sr", "sw", "war",
)

ALBUM_TYPES = ("album", "single", "compilation")

# Audio and lyric measures combined into the aggressiveness score, each
# standardized and weighted equally, summed in this order.
AGGRESSIVENESS_INPUTS = ("centroid", "bpm", "flux", "swear_ratio", "loudness", "rolloff")

# Audio measures of the standard-score report.
STANDARDIZED_AUDIO = ("centroid", "bpm", "flux", "loudness", "rolloff")


def artist_rules(as_of: dt.date | None = CATALOGUE_AS_OF) -> list:
    """The seven artist rules."""
    return [
        InSet("gender", ("M", "F")),
        NumericRange("longitude", -180, 180),
        NumericRange("latitude", -90, 90),
        DateRange("birth_date", dt.date(1920, 1, 1), as_of),
        DateRange("active_start", dt.date(1940, 1, 1), as_of),
        DateRange("active_end", dt.date(1920, 1, 1), as_of),
        InSet("region", ITALIAN_REGIONS),
    ]


def track_rules(as_of: dt.date | None = CATALOGUE_AS_OF) -> list:
    """The thirty declared track rules.

    The rule on ``rollof`` names no column (the column is ``rolloff``), so it
    never runs; rule coverage reports it as unmatched.
    """
    at_least_zero = [
        "tokens_per_sent", "char_per_tok", "lexical_density", "avg_token_per_clause",
        "bpm", "centroid", "rollof", "flux", "rms", "zcr", "flatness", "spectral_complexity", "pitch", "loudness",
    ]
    return [
        NumericRange("stats_pageviews", 0.0, None),
        NumericRange("swear_IT", 0, 1e6),
        NumericRange("swear_EN", 0, 1e6),
        NumericRange("year", 1920, 2025),
        NumericRange("month", 1, 12),
        NumericRange("day", 1, 31),
        NumericRange("n_sentences", 0, 1e10),
        NumericRange("n_tokens", 0, 1e10),
        *[NumericRange(c, 0.0, None) for c in at_least_zero],
        DateRange("album_release_date", dt.date(1920, 1, 1), as_of),
        NumericRange("disc_number", 0, 1e6),
        NumericRange("track_number", 0, 1e6),
        NumericRange("duration_ms", 0, 1e12),
        NumericRange("popularity", 0, 1e12),
        InSet("album_type", ALBUM_TYPES),
        InSet("explicit", (True, False)),
        InSet("language", LANGUAGE_CODES),
    ]
