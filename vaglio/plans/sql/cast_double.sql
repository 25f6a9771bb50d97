-- Coordinates as doubles.
-- uses: cast_artists
SELECT row_id, latitude, longitude FROM cast_artists
