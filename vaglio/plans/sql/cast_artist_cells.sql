-- Cleaned artists unpivoted to one row per cell with its missing flag (a shared view).
-- uses: cast_artists
SELECT row_id, name AS column_name, value IS NULL AS is_missing
FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM cast_artists) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_id))))
