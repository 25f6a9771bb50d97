-- Numeric track column pairs with |r| above 0.8, each pair once in table order.
-- uses: correlation_matrix
, names AS (SELECT * FROM (VALUES ('year', 1), ('month', 2), ('day', 3), ('disc_number', 4), ('track_number', 5), ('duration_ms', 6), ('explicit', 7), ('popularity', 8), ('stats_pageviews', 9), ('n_sentences', 10), ('n_tokens', 11), ('tokens_per_sent', 12), ('char_per_tok', 13), ('lexical_density', 14), ('avg_token_per_clause', 15), ('swear_IT', 16), ('swear_EN', 17), ('bpm', 18), ('centroid', 19), ('rolloff', 20), ('flux', 21), ('rms', 22), ('zcr', 23), ('flatness', 24), ('spectral_complexity', 25), ('pitch', 26), ('loudness', 27)) v(name, pos))
SELECT m.col_a, m.col_b, m.corr FROM correlation_matrix m JOIN names a ON a.name = m.col_a JOIN names b ON b.name = m.col_b
WHERE a.pos < b.pos AND abs(m.corr) > 0.8
