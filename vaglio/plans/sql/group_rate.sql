-- Per track artist key: tracks with a guest, all tracks, their ratio.
-- uses: has_collaboration, cleaned_tracks
SELECT t.id_artist, CAST(sum(h.has_collaboration) AS BIGINT) AS n_collab_tracks, CAST(count(*) AS BIGINT) AS n_total_tracks,
    sum(h.has_collaboration) / count(*) AS collab_rate
FROM cleaned_tracks t JOIN has_collaboration h USING (row_id)
WHERE t.id_artist IS NOT NULL
GROUP BY t.id_artist
