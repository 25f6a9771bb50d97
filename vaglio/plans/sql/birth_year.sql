-- Year of each artist's birth date.
-- uses: cast_artists
SELECT row_id, CAST(year(birth_date) AS BIGINT) AS birth_year FROM cast_artists
