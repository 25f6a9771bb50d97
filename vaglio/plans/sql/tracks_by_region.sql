-- Tracks and distinct artists per artist region; unknown artists in the NULL region.
-- uses: cleaned_tracks, cast_artists
, first_artist AS (SELECT id_author, region FROM cast_artists QUALIFY row_number() OVER (PARTITION BY id_author ORDER BY row_id) = 1)
SELECT a.region, CAST(count(*) AS BIGINT) AS n_tracks, CAST(count(DISTINCT t.id_artist) AS BIGINT) AS n_artists
FROM cleaned_tracks t LEFT JOIN first_artist a ON t.id_artist = a.id_author GROUP BY a.region
