-- Artist birth dates before 1920 or after 2025-06-30.
-- uses: cast_artists
SELECT row_id, 'birth_date' AS column_name, CASE WHEN birth_date < DATE '1920-01-01' THEN 'too_old' ELSE 'too_young' END AS reason
FROM cast_artists WHERE birth_date < DATE '1920-01-01' OR birth_date > DATE '2025-06-30'
