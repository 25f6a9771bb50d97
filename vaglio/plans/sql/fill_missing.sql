-- Every artist row with its per-key track statistics, zero without tracks.
-- uses: aggregate_join
SELECT row_id, id_author, coalesce(n_collab_tracks, 0) AS n_collab_tracks, coalesce(n_total_tracks, 0) AS n_total_tracks,
    coalesce(collab_rate, 0.0) AS collab_rate
FROM aggregate_join
