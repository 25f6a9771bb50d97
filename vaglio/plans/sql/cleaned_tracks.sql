-- The cleaned tracks: cast, minus the ten dropped columns.
-- uses: cast_tracks
SELECT
    row_id,
    "id_artist",
    "name_artist",
    "title",
    "featured_artists",
    "album_name",
    "album_type",
    "album_release_date",
    "year",
    "month",
    "day",
    "disc_number",
    "track_number",
    "duration_ms",
    "explicit",
    "popularity",
    "stats_pageviews",
    "language",
    "lyrics",
    "n_tokens",
    "tokens_per_sent",
    "char_per_tok",
    "lexical_density",
    "avg_token_per_clause",
    "swear_IT",
    "swear_EN",
    "swear_IT_words",
    "swear_EN_words",
    "bpm",
    "centroid",
    "rolloff",
    "flux",
    "flatness",
    "spectral_complexity",
    "pitch",
    "loudness"
FROM cast_tracks
