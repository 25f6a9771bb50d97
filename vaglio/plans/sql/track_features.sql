-- The cleaned tracks with their seven features; one row per track and matching artist row.
-- uses: cleaned_tracks, cast_artists, swear_ratio, aggressiveness, relative_popularity, release_season, has_collaboration, song_age
SELECT t.*, sr.swear_ratio, ag.aggressiveness, rp.relative_popularity,
    CAST(t."year" - year(a.birth_date) AS BIGINT) AS artist_age_at_release,
    rs.release_season, hc.has_collaboration, sa.song_age
FROM cleaned_tracks t
LEFT JOIN cast_artists a ON t.id_artist = a.id_author
JOIN swear_ratio sr ON sr.row_id = t.row_id
JOIN aggressiveness ag ON ag.row_id = t.row_id
JOIN relative_popularity rp ON rp.row_id = t.row_id
JOIN release_season rs ON rs.row_id = t.row_id
JOIN has_collaboration hc ON hc.row_id = t.row_id
JOIN song_age sa ON sa.row_id = t.row_id
