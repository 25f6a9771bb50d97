-- The free-text track columns as text, missing-value tokens as NULL.
-- uses: raw_tracks
SELECT row_id, "id", "id_artist", "name_artist", "full_title", "title", "featured_artists", "primary_artist", "album", "album_name", "id_album", "album_image", "lyrics"
FROM raw_tracks
