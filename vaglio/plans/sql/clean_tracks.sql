-- The cleaned tracks.
-- uses: cleaned_tracks
SELECT * FROM cleaned_tracks
