-- Every artist row with its collaboration counts and rate, 0 without tracks.
-- uses: group_rate, cast_artists
SELECT a.row_id, a.id_author, coalesce(g.n_collab_tracks, 0) AS n_collab_tracks, coalesce(g.n_total_tracks, 0) AS n_total_tracks,
    coalesce(g.collab_rate, 0.0) AS artist_collab_rate
FROM cast_artists a LEFT JOIN group_rate g ON a.id_author = g.id_artist
