-- Pearson r of every ordered pair of the 27 numeric and boolean track columns.
-- uses: cast_tracks
, cells AS (SELECT row_id, name, value FROM (SELECT row_id, "year"::DOUBLE AS "year", "month"::DOUBLE AS "month", "day"::DOUBLE AS "day", disc_number::DOUBLE AS disc_number, track_number::DOUBLE AS track_number, duration_ms::DOUBLE AS duration_ms, explicit::INT::DOUBLE AS explicit, popularity::DOUBLE AS popularity, stats_pageviews::DOUBLE AS stats_pageviews, n_sentences::DOUBLE AS n_sentences, n_tokens::DOUBLE AS n_tokens, tokens_per_sent, char_per_tok, lexical_density, avg_token_per_clause, swear_IT::DOUBLE AS swear_IT, swear_EN::DOUBLE AS swear_EN, bpm, centroid, rolloff, flux, rms, zcr, flatness, spectral_complexity, pitch, loudness FROM cast_tracks) UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (row_id))))),
pairs AS (
    SELECT a.name AS col_a, b.name AS col_b, count(*) AS n, corr(b.value, a.value) AS r,
        min(a.value) < max(a.value) AND min(b.value) < max(b.value) AS varies
    FROM cells a JOIN cells b USING (row_id) GROUP BY a.name, b.name),
names AS (SELECT * FROM (VALUES ('year', 1), ('month', 2), ('day', 3), ('disc_number', 4), ('track_number', 5), ('duration_ms', 6), ('explicit', 7), ('popularity', 8), ('stats_pageviews', 9), ('n_sentences', 10), ('n_tokens', 11), ('tokens_per_sent', 12), ('char_per_tok', 13), ('lexical_density', 14), ('avg_token_per_clause', 15), ('swear_IT', 16), ('swear_EN', 17), ('bpm', 18), ('centroid', 19), ('rolloff', 20), ('flux', 21), ('rms', 22), ('zcr', 23), ('flatness', 24), ('spectral_complexity', 25), ('pitch', 26), ('loudness', 27)) v(name, pos))
SELECT na.name AS col_a, nb.name AS col_b,
    CASE WHEN p.n >= 2 AND p.varies THEN CASE WHEN na.name = nb.name THEN 1.0 ELSE greatest(-1.0, least(1.0, p.r)) END END AS corr
FROM names na CROSS JOIN names nb LEFT JOIN pairs p ON p.col_a = na.name AND p.col_b = nb.name
