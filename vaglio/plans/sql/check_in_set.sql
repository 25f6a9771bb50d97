-- Artist genders outside {M, F}, missing included.
-- uses: cast_artists
SELECT row_id, 'gender' AS column_name, 'value ''' || coalesce(gender, 'nan') || ''' not in allowed set' AS reason
FROM cast_artists WHERE gender IS NULL OR gender NOT IN ('M', 'F')
