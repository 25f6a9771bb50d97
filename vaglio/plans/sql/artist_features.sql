-- The cleaned artists with starting age, age, birth year and collaboration rate.
-- uses: cast_artists, starting_age, artist_age, birth_year, artist_collab_rate
SELECT a.*, s.starting_age, g.artist_age, b.birth_year, c.artist_collab_rate
FROM cast_artists a
JOIN starting_age s ON s.row_id = a.row_id
JOIN artist_age g ON g.row_id = a.row_id
JOIN birth_year b ON b.row_id = a.row_id
JOIN artist_collab_rate c ON c.row_id = a.row_id
