-- The birth-year lookup without its helper column.
-- uses: cleaned_tracks, cast_artists
SELECT t.row_id, t.id_artist
FROM cleaned_tracks t LEFT JOIN cast_artists a ON t.id_artist IS NOT DISTINCT FROM a.id_author
