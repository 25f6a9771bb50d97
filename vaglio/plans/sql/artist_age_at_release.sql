-- Release year minus the joined artist's birth year, per track and matching artist row.
-- uses: cleaned_tracks, cast_artists
SELECT t.row_id, CAST(t."year" - year(a.birth_date) AS BIGINT) AS artist_age_at_release
FROM cleaned_tracks t LEFT JOIN cast_artists a ON t.id_artist IS NOT DISTINCT FROM a.id_author
