-- The two flags as booleans.
-- uses: cast_tracks
SELECT row_id, explicit, modified_popularity FROM cast_tracks
