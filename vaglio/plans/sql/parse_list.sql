-- The swear-word lists as arrays.
-- uses: cast_tracks
SELECT row_id, swear_IT_words, swear_EN_words FROM cast_tracks
