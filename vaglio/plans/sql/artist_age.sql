-- 2025 minus the birth year.
-- uses: cast_artists
SELECT row_id, CAST(2025 - year(birth_date) AS BIGINT) AS artist_age FROM cast_artists
