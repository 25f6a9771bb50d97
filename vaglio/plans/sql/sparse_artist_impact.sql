-- Cleaned tracks whose artist key belongs to a sparse artist row.
-- uses: sparse_rows, cast_artists, cleaned_tracks
SELECT t.row_id, t.id_artist FROM cleaned_tracks t
WHERE t.id_artist IN (SELECT a.id_author FROM cast_artists a JOIN sparse_rows s USING (row_id))
