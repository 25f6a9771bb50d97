-- Swear words over tokens per track; NULL for no tokens.
-- uses: cleaned_tracks
SELECT row_id, CASE WHEN n_tokens = 0 THEN NULL ELSE CAST(swear_IT + swear_EN AS DOUBLE) / n_tokens END AS swear_ratio
FROM cleaned_tracks
