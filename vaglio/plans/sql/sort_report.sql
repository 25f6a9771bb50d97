-- The cast track columns ranked by missing values, most first, then name.
-- uses: cast_track_cells
SELECT CAST(row_number() OVER (ORDER BY n_missing DESC, column_name) AS INT) AS rank, column_name, n_missing
FROM (SELECT column_name, CAST(count(*) FILTER (WHERE is_missing) AS BIGINT) AS n_missing FROM cast_track_cells GROUP BY column_name)
