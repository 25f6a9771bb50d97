-- The cleaned artists.
-- uses: cast_artists
SELECT * FROM cast_artists
