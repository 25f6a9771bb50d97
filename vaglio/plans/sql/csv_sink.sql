-- The cleaned tracks after a CSV round trip, empty text read back as NULL.
-- uses: cleaned_tracks
SELECT * REPLACE (nullif(id_artist, '') AS id_artist, nullif(name_artist, '') AS name_artist, nullif(title, '') AS title,
    nullif(featured_artists, '') AS featured_artists, nullif(album_name, '') AS album_name, nullif(album_type, '') AS album_type,
    nullif("language", '') AS "language", nullif(lyrics, '') AS lyrics)
FROM cleaned_tracks
