-- Missing values per cast track column, for columns that have any.
-- uses: cast_track_cells
SELECT column_name, CAST(count(*) FILTER (WHERE is_missing) AS BIGINT) AS n_missing
FROM cast_track_cells GROUP BY column_name HAVING count(*) FILTER (WHERE is_missing) > 0
