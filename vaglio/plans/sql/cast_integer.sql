-- Year, popularity and token count as integers.
-- uses: cast_tracks
SELECT row_id, "year", popularity, n_tokens FROM cast_tracks
