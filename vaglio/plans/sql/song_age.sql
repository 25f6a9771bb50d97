-- 2025 minus the release year.
-- uses: cleaned_tracks
SELECT row_id, CAST(2025 - "year" AS BIGINT) AS song_age FROM cleaned_tracks
