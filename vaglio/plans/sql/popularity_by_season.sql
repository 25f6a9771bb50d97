-- Track count, mean popularity and explicit share per release season.
-- uses: release_season, cleaned_tracks
SELECT s.release_season, CAST(count(*) AS BIGINT) AS n_tracks, avg(t.popularity) AS avg_popularity,
    count(*) FILTER (WHERE t.explicit) / nullif(count(t.explicit), 0) AS explicit_share
FROM cleaned_tracks t JOIN release_season s USING (row_id) GROUP BY s.release_season
