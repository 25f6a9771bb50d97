-- All 45 track columns cast to their catalogue types.
-- uses: raw_tracks
SELECT
    row_id,
    "id" AS "id",
    "id_artist" AS "id_artist",
    "name_artist" AS "name_artist",
    "full_title" AS "full_title",
    "title" AS "title",
    "featured_artists" AS "featured_artists",
    "primary_artist" AS "primary_artist",
    "album" AS "album",
    "album_name" AS "album_name",
    "id_album" AS "id_album",
    "album_image" AS "album_image",
    "album_type" AS "album_type",
    CASE WHEN regexp_full_match("album_release_date", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime("album_release_date", '%Y-%m-%d') AS DATE) END AS "album_release_date",
    CASE WHEN NOT regexp_full_match("year", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR TRY_CAST("year" AS DECIMAL(38,18)) IS NULL THEN NULL WHEN TRY_CAST("year" AS DECIMAL(38,18)) = floor(TRY_CAST("year" AS DECIMAL(38,18))) THEN TRY_CAST(TRY_CAST("year" AS DECIMAL(38,18)) AS BIGINT) ELSE error('not a whole number: ' || "year") END AS "year",
    CASE WHEN NOT regexp_full_match("month", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR TRY_CAST("month" AS DECIMAL(38,18)) IS NULL THEN NULL WHEN TRY_CAST("month" AS DECIMAL(38,18)) = floor(TRY_CAST("month" AS DECIMAL(38,18))) THEN TRY_CAST(TRY_CAST("month" AS DECIMAL(38,18)) AS BIGINT) ELSE error('not a whole number: ' || "month") END AS "month",
    CASE WHEN NOT regexp_full_match("day", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR TRY_CAST("day" AS DECIMAL(38,18)) IS NULL THEN NULL WHEN TRY_CAST("day" AS DECIMAL(38,18)) = floor(TRY_CAST("day" AS DECIMAL(38,18))) THEN TRY_CAST(TRY_CAST("day" AS DECIMAL(38,18)) AS BIGINT) ELSE error('not a whole number: ' || "day") END AS "day",
    CASE WHEN NOT regexp_full_match("disc_number", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR TRY_CAST("disc_number" AS DECIMAL(38,18)) IS NULL THEN NULL WHEN TRY_CAST("disc_number" AS DECIMAL(38,18)) = floor(TRY_CAST("disc_number" AS DECIMAL(38,18))) THEN TRY_CAST(TRY_CAST("disc_number" AS DECIMAL(38,18)) AS BIGINT) ELSE error('not a whole number: ' || "disc_number") END AS "disc_number",
    CASE WHEN NOT regexp_full_match("track_number", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR TRY_CAST("track_number" AS DECIMAL(38,18)) IS NULL THEN NULL WHEN TRY_CAST("track_number" AS DECIMAL(38,18)) = floor(TRY_CAST("track_number" AS DECIMAL(38,18))) THEN TRY_CAST(TRY_CAST("track_number" AS DECIMAL(38,18)) AS BIGINT) ELSE error('not a whole number: ' || "track_number") END AS "track_number",
    CASE WHEN NOT regexp_full_match("duration_ms", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR TRY_CAST("duration_ms" AS DECIMAL(38,18)) IS NULL THEN NULL WHEN TRY_CAST("duration_ms" AS DECIMAL(38,18)) = floor(TRY_CAST("duration_ms" AS DECIMAL(38,18))) THEN TRY_CAST(TRY_CAST("duration_ms" AS DECIMAL(38,18)) AS BIGINT) ELSE error('not a whole number: ' || "duration_ms") END AS "duration_ms",
    CASE WHEN "explicit" IS NULL THEN NULL WHEN "explicit" IN ('True', 'true', '1') THEN true WHEN "explicit" IN ('False', 'false', '0') THEN false ELSE error('not a flag: ' || "explicit") END AS "explicit",
    CASE WHEN "modified_popularity" IS NULL THEN NULL WHEN "modified_popularity" IN ('True', 'true', '1') THEN true WHEN "modified_popularity" IN ('False', 'false', '0') THEN false ELSE error('not a flag: ' || "modified_popularity") END AS "modified_popularity",
    CASE WHEN NOT regexp_full_match("popularity", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR TRY_CAST("popularity" AS DECIMAL(38,18)) IS NULL THEN NULL WHEN TRY_CAST("popularity" AS DECIMAL(38,18)) = floor(TRY_CAST("popularity" AS DECIMAL(38,18))) THEN TRY_CAST(TRY_CAST("popularity" AS DECIMAL(38,18)) AS BIGINT) ELSE error('not a whole number: ' || "popularity") END AS "popularity",
    CASE WHEN NOT regexp_full_match("stats_pageviews", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR TRY_CAST("stats_pageviews" AS DECIMAL(38,18)) IS NULL THEN NULL WHEN TRY_CAST("stats_pageviews" AS DECIMAL(38,18)) = floor(TRY_CAST("stats_pageviews" AS DECIMAL(38,18))) THEN TRY_CAST(TRY_CAST("stats_pageviews" AS DECIMAL(38,18)) AS BIGINT) ELSE error('not a whole number: ' || "stats_pageviews") END AS "stats_pageviews",
    "language" AS "language",
    "lyrics" AS "lyrics",
    CASE WHEN NOT regexp_full_match("n_sentences", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR TRY_CAST("n_sentences" AS DECIMAL(38,18)) IS NULL THEN NULL WHEN TRY_CAST("n_sentences" AS DECIMAL(38,18)) = floor(TRY_CAST("n_sentences" AS DECIMAL(38,18))) THEN TRY_CAST(TRY_CAST("n_sentences" AS DECIMAL(38,18)) AS BIGINT) ELSE error('not a whole number: ' || "n_sentences") END AS "n_sentences",
    CASE WHEN NOT regexp_full_match("n_tokens", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR TRY_CAST("n_tokens" AS DECIMAL(38,18)) IS NULL THEN NULL WHEN TRY_CAST("n_tokens" AS DECIMAL(38,18)) = floor(TRY_CAST("n_tokens" AS DECIMAL(38,18))) THEN TRY_CAST(TRY_CAST("n_tokens" AS DECIMAL(38,18)) AS BIGINT) ELSE error('not a whole number: ' || "n_tokens") END AS "n_tokens",
    CASE WHEN regexp_full_match("tokens_per_sent", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST("tokens_per_sent" AS DOUBLE)) THEN TRY_CAST("tokens_per_sent" AS DOUBLE) END AS "tokens_per_sent",
    CASE WHEN regexp_full_match("char_per_tok", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST("char_per_tok" AS DOUBLE)) THEN TRY_CAST("char_per_tok" AS DOUBLE) END AS "char_per_tok",
    CASE WHEN regexp_full_match("lexical_density", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST("lexical_density" AS DOUBLE)) THEN TRY_CAST("lexical_density" AS DOUBLE) END AS "lexical_density",
    CASE WHEN regexp_full_match("avg_token_per_clause", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST("avg_token_per_clause" AS DOUBLE)) THEN TRY_CAST("avg_token_per_clause" AS DOUBLE) END AS "avg_token_per_clause",
    CASE WHEN NOT regexp_full_match("swear_IT", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR TRY_CAST("swear_IT" AS DECIMAL(38,18)) IS NULL THEN NULL WHEN TRY_CAST("swear_IT" AS DECIMAL(38,18)) = floor(TRY_CAST("swear_IT" AS DECIMAL(38,18))) THEN TRY_CAST(TRY_CAST("swear_IT" AS DECIMAL(38,18)) AS BIGINT) ELSE error('not a whole number: ' || "swear_IT") END AS "swear_IT",
    CASE WHEN NOT regexp_full_match("swear_EN", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR TRY_CAST("swear_EN" AS DECIMAL(38,18)) IS NULL THEN NULL WHEN TRY_CAST("swear_EN" AS DECIMAL(38,18)) = floor(TRY_CAST("swear_EN" AS DECIMAL(38,18))) THEN TRY_CAST(TRY_CAST("swear_EN" AS DECIMAL(38,18)) AS BIGINT) ELSE error('not a whole number: ' || "swear_EN") END AS "swear_EN",
    CASE WHEN regexp_full_match(coalesce("swear_IT_words", ''), $$[ \t]*\[\s*(?:(?:'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\")(?:\s*,\s*(?:'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\"))*\s*,?)?\s*\]\s*$$) THEN list_transform(regexp_extract_all("swear_IT_words", $$'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\"$$), lambda x: regexp_replace(x[2:length(x) - 1], '\\(.)', '\1', 'g')) ELSE CAST([] AS VARCHAR[]) END AS "swear_IT_words",
    CASE WHEN regexp_full_match(coalesce("swear_EN_words", ''), $$[ \t]*\[\s*(?:(?:'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\")(?:\s*,\s*(?:'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\"))*\s*,?)?\s*\]\s*$$) THEN list_transform(regexp_extract_all("swear_EN_words", $$'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\"$$), lambda x: regexp_replace(x[2:length(x) - 1], '\\(.)', '\1', 'g')) ELSE CAST([] AS VARCHAR[]) END AS "swear_EN_words",
    CASE WHEN regexp_full_match("bpm", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST("bpm" AS DOUBLE)) THEN TRY_CAST("bpm" AS DOUBLE) END AS "bpm",
    CASE WHEN regexp_full_match("centroid", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST("centroid" AS DOUBLE)) THEN TRY_CAST("centroid" AS DOUBLE) END AS "centroid",
    CASE WHEN regexp_full_match("rolloff", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST("rolloff" AS DOUBLE)) THEN TRY_CAST("rolloff" AS DOUBLE) END AS "rolloff",
    CASE WHEN regexp_full_match("flux", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST("flux" AS DOUBLE)) THEN TRY_CAST("flux" AS DOUBLE) END AS "flux",
    CASE WHEN regexp_full_match("rms", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST("rms" AS DOUBLE)) THEN TRY_CAST("rms" AS DOUBLE) END AS "rms",
    CASE WHEN regexp_full_match("zcr", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST("zcr" AS DOUBLE)) THEN TRY_CAST("zcr" AS DOUBLE) END AS "zcr",
    CASE WHEN regexp_full_match("flatness", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST("flatness" AS DOUBLE)) THEN TRY_CAST("flatness" AS DOUBLE) END AS "flatness",
    CASE WHEN regexp_full_match("spectral_complexity", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST("spectral_complexity" AS DOUBLE)) THEN TRY_CAST("spectral_complexity" AS DOUBLE) END AS "spectral_complexity",
    CASE WHEN regexp_full_match("pitch", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST("pitch" AS DOUBLE)) THEN TRY_CAST("pitch" AS DOUBLE) END AS "pitch",
    CASE WHEN regexp_full_match("loudness", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST("loudness" AS DOUBLE)) THEN TRY_CAST("loudness" AS DOUBLE) END AS "loudness"
FROM raw_tracks
