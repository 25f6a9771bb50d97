-- The first five artist records as delivered.
SELECT * FROM artists ORDER BY row_id LIMIT 5
