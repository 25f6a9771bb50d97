-- Season of the release month; anything else is Fall.
-- uses: cleaned_tracks
SELECT row_id, CASE WHEN "month" IN (12, 1, 2) THEN 'Winter' WHEN "month" IN (3, 4, 5) THEN 'Spring'
    WHEN "month" IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS release_season
FROM cleaned_tracks
