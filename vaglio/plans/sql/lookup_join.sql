-- Each track with the birth year of every matching artist row.
-- uses: cleaned_tracks, cast_artists
SELECT t.row_id, t.id_artist, CAST(year(a.birth_date) AS BIGINT) AS birth_year
FROM cleaned_tracks t LEFT JOIN cast_artists a ON t.id_artist IS NOT DISTINCT FROM a.id_author
