-- Artist rows and mean collaboration rate per gender.
-- uses: artist_collab_rate, cast_artists
SELECT a.gender, CAST(count(*) AS BIGINT) AS n_artists, avg(r.artist_collab_rate) AS avg_collab_rate
FROM cast_artists a JOIN artist_collab_rate r USING (row_id) GROUP BY a.gender
