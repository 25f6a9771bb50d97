-- Every artist row with its per-key track statistics, NULL without tracks.
-- uses: group_rate, cast_artists
SELECT a.row_id, a.id_author, g.n_collab_tracks, g.n_total_tracks, g.collab_rate
FROM cast_artists a LEFT JOIN group_rate g ON a.id_author = g.id_artist
