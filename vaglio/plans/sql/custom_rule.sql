-- Artists whose activity starts before their birth.
-- uses: cast_artists
SELECT row_id, 'active_start' AS column_name, 'starts before birth' AS reason
FROM cast_artists WHERE active_start < birth_date
