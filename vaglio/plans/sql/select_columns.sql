-- The cleaned track columns that the age-at-release feature reads.
-- uses: cleaned_tracks
SELECT row_id, id_artist, "year" FROM cleaned_tracks
