-- Missing flag of every cleaned artist cell.
-- uses: cast_artist_cells
SELECT row_id, column_name, is_missing FROM cast_artist_cells
