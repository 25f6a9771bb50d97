-- Dense popularity rank within the artist name, most popular first.
-- uses: cleaned_tracks
SELECT row_id, CASE WHEN name_artist IS NOT NULL AND popularity IS NOT NULL THEN
    CAST(dense_rank() OVER (PARTITION BY name_artist, popularity IS NULL ORDER BY popularity DESC) AS BIGINT) END AS relative_popularity
FROM cleaned_tracks
