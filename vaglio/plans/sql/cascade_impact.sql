-- Distinct sparse artist keys and the tracks that carry them.
-- uses: sparse_rows, cast_artists, sparse_artist_impact
SELECT (SELECT CAST(count(DISTINCT a.id_author) AS BIGINT) FROM cast_artists a JOIN sparse_rows s USING (row_id)) AS n_artist_keys,
    (SELECT CAST(count(*) AS BIGINT) FROM sparse_artist_impact) AS n_tracks
