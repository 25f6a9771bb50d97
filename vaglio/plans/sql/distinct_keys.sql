-- Distinct non-missing artist keys of the artist rows missing more than half their fields.
-- uses: sparse_rows, cast_artists
SELECT DISTINCT a.id_author FROM cast_artists a JOIN sparse_rows s USING (row_id) WHERE a.id_author IS NOT NULL
