-- The cast tracks without the seven unused or redundant columns.
-- uses: cast_tracks
SELECT * EXCLUDE (id, full_title, primary_artist, album, album_image, id_album, modified_popularity) FROM cast_tracks
