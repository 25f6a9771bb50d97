-- Every violation of the 29 active track rules.
-- uses: cast_tracks
SELECT row_id, 'stats_pageviews' AS column_name, CASE WHEN "stats_pageviews" < 0 THEN 'too small stats_pageviews' ELSE 'too large stats_pageviews' END AS reason FROM cast_tracks WHERE "stats_pageviews" < 0
UNION ALL
SELECT row_id, 'swear_IT' AS column_name, CASE WHEN "swear_IT" < 0 THEN 'too small swear_IT' ELSE 'too large swear_IT' END AS reason FROM cast_tracks WHERE "swear_IT" < 0 OR "swear_IT" > 1e6
UNION ALL
SELECT row_id, 'swear_EN' AS column_name, CASE WHEN "swear_EN" < 0 THEN 'too small swear_EN' ELSE 'too large swear_EN' END AS reason FROM cast_tracks WHERE "swear_EN" < 0 OR "swear_EN" > 1e6
UNION ALL
SELECT row_id, 'year' AS column_name, CASE WHEN "year" < 1920 THEN 'too small year' ELSE 'too large year' END AS reason FROM cast_tracks WHERE "year" < 1920 OR "year" > 2025
UNION ALL
SELECT row_id, 'month' AS column_name, CASE WHEN "month" < 1 THEN 'too small month' ELSE 'too large month' END AS reason FROM cast_tracks WHERE "month" < 1 OR "month" > 12
UNION ALL
SELECT row_id, 'day' AS column_name, CASE WHEN "day" < 1 THEN 'too small day' ELSE 'too large day' END AS reason FROM cast_tracks WHERE "day" < 1 OR "day" > 31
UNION ALL
SELECT row_id, 'n_sentences' AS column_name, CASE WHEN "n_sentences" < 0 THEN 'too small n_sentences' ELSE 'too large n_sentences' END AS reason FROM cast_tracks WHERE "n_sentences" < 0 OR "n_sentences" > 1e10
UNION ALL
SELECT row_id, 'n_tokens' AS column_name, CASE WHEN "n_tokens" < 0 THEN 'too small n_tokens' ELSE 'too large n_tokens' END AS reason FROM cast_tracks WHERE "n_tokens" < 0 OR "n_tokens" > 1e10
UNION ALL
SELECT row_id, 'tokens_per_sent' AS column_name, CASE WHEN "tokens_per_sent" < 0 THEN 'too small tokens_per_sent' ELSE 'too large tokens_per_sent' END AS reason FROM cast_tracks WHERE "tokens_per_sent" < 0
UNION ALL
SELECT row_id, 'char_per_tok' AS column_name, CASE WHEN "char_per_tok" < 0 THEN 'too small char_per_tok' ELSE 'too large char_per_tok' END AS reason FROM cast_tracks WHERE "char_per_tok" < 0
UNION ALL
SELECT row_id, 'lexical_density' AS column_name, CASE WHEN "lexical_density" < 0 THEN 'too small lexical_density' ELSE 'too large lexical_density' END AS reason FROM cast_tracks WHERE "lexical_density" < 0
UNION ALL
SELECT row_id, 'avg_token_per_clause' AS column_name, CASE WHEN "avg_token_per_clause" < 0 THEN 'too small avg_token_per_clause' ELSE 'too large avg_token_per_clause' END AS reason FROM cast_tracks WHERE "avg_token_per_clause" < 0
UNION ALL
SELECT row_id, 'bpm' AS column_name, CASE WHEN "bpm" < 0 THEN 'too small bpm' ELSE 'too large bpm' END AS reason FROM cast_tracks WHERE "bpm" < 0
UNION ALL
SELECT row_id, 'centroid' AS column_name, CASE WHEN "centroid" < 0 THEN 'too small centroid' ELSE 'too large centroid' END AS reason FROM cast_tracks WHERE "centroid" < 0
UNION ALL
SELECT row_id, 'flux' AS column_name, CASE WHEN "flux" < 0 THEN 'too small flux' ELSE 'too large flux' END AS reason FROM cast_tracks WHERE "flux" < 0
UNION ALL
SELECT row_id, 'rms' AS column_name, CASE WHEN "rms" < 0 THEN 'too small rms' ELSE 'too large rms' END AS reason FROM cast_tracks WHERE "rms" < 0
UNION ALL
SELECT row_id, 'zcr' AS column_name, CASE WHEN "zcr" < 0 THEN 'too small zcr' ELSE 'too large zcr' END AS reason FROM cast_tracks WHERE "zcr" < 0
UNION ALL
SELECT row_id, 'flatness' AS column_name, CASE WHEN "flatness" < 0 THEN 'too small flatness' ELSE 'too large flatness' END AS reason FROM cast_tracks WHERE "flatness" < 0
UNION ALL
SELECT row_id, 'spectral_complexity' AS column_name, CASE WHEN "spectral_complexity" < 0 THEN 'too small spectral_complexity' ELSE 'too large spectral_complexity' END AS reason FROM cast_tracks WHERE "spectral_complexity" < 0
UNION ALL
SELECT row_id, 'pitch' AS column_name, CASE WHEN "pitch" < 0 THEN 'too small pitch' ELSE 'too large pitch' END AS reason FROM cast_tracks WHERE "pitch" < 0
UNION ALL
SELECT row_id, 'loudness' AS column_name, CASE WHEN "loudness" < 0 THEN 'too small loudness' ELSE 'too large loudness' END AS reason FROM cast_tracks WHERE "loudness" < 0
UNION ALL
SELECT row_id, 'disc_number' AS column_name, CASE WHEN "disc_number" < 0 THEN 'too small disc_number' ELSE 'too large disc_number' END AS reason FROM cast_tracks WHERE "disc_number" < 0 OR "disc_number" > 1e6
UNION ALL
SELECT row_id, 'track_number' AS column_name, CASE WHEN "track_number" < 0 THEN 'too small track_number' ELSE 'too large track_number' END AS reason FROM cast_tracks WHERE "track_number" < 0 OR "track_number" > 1e6
UNION ALL
SELECT row_id, 'duration_ms' AS column_name, CASE WHEN "duration_ms" < 0 THEN 'too small duration_ms' ELSE 'too large duration_ms' END AS reason FROM cast_tracks WHERE "duration_ms" < 0 OR "duration_ms" > 1e12
UNION ALL
SELECT row_id, 'popularity' AS column_name, CASE WHEN "popularity" < 0 THEN 'too small popularity' ELSE 'too large popularity' END AS reason FROM cast_tracks WHERE "popularity" < 0 OR "popularity" > 1e12
UNION ALL
SELECT row_id, 'album_release_date', CASE WHEN album_release_date < DATE '1920-01-01' THEN 'too_old' ELSE 'too_young' END FROM cast_tracks WHERE album_release_date < DATE '1920-01-01' OR album_release_date > DATE '2025-06-30'
UNION ALL
SELECT row_id, 'album_type', 'value ''' || coalesce(album_type, 'nan') || ''' not in allowed set' FROM cast_tracks WHERE album_type IS NULL OR album_type NOT IN ('album', 'single', 'compilation')
UNION ALL
SELECT row_id, 'explicit', 'value ''nan'' not in allowed set' FROM cast_tracks WHERE explicit IS NULL
UNION ALL
SELECT row_id, 'language', 'value ''' || coalesce("language", 'nan') || ''' not in allowed set' FROM cast_tracks WHERE "language" IS NULL OR "language" NOT IN ('aa', 'bg', 'ca', 'chr', 'co', 'cs', 'cy', 'da', 'de', 'en', 'eo', 'es', 'et', 'eu', 'fr', 'gl', 'ia', 'it', 'la', 'lt', 'mt', 'nl', 'no', 'pl', 'pt', 'qu', 'rm', 'ro', 'ru', 'rw', 'sco', 'sq', 'sr', 'sw', 'war')
