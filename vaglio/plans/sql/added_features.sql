-- Name, type and non-missing count of each column the feature job adds to the tracks.
-- uses: track_features
SELECT column_name, data_type, CAST(non_null AS BIGINT) AS non_null FROM (
    SELECT 'swear_ratio' AS column_name, 'double' AS data_type, count(swear_ratio) AS non_null FROM track_features
    UNION ALL SELECT 'aggressiveness', 'double', count(aggressiveness) FROM track_features
    UNION ALL SELECT 'relative_popularity', 'bigint', count(relative_popularity) FROM track_features
    UNION ALL SELECT 'artist_age_at_release', 'bigint', count(artist_age_at_release) FROM track_features
    UNION ALL SELECT 'release_season', 'string', count(release_season) FROM track_features
    UNION ALL SELECT 'has_collaboration', 'int', count(has_collaboration) FROM track_features
    UNION ALL SELECT 'song_age', 'bigint', count(song_age) FROM track_features
)
