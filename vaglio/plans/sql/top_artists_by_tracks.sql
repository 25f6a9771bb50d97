-- The ten artist keys with the most tracks and their share of all tracks.
-- uses: cleaned_tracks
, counts AS (SELECT id_artist, count(*) AS n FROM cleaned_tracks WHERE id_artist IS NOT NULL GROUP BY id_artist),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, id_artist) AS INT) AS position, id_artist, CAST(n AS BIGINT) AS n_tracks FROM counts)
SELECT position, id_artist, n_tracks, n_tracks / (SELECT count(*) FROM cleaned_tracks) AS share FROM ranked WHERE position <= 10
