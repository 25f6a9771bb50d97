-- Type and non-missing count of every cleaned artist column, with the row count.
-- uses: cast_artist_cells
SELECT CAST(p.position AS INT) AS position, p.column_name, p.data_type,
    CAST(count(*) FILTER (WHERE NOT c.is_missing) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS n_rows
FROM cast_artist_cells c JOIN (VALUES (1, 'id_author', 'string'), (2, 'name', 'string'), (3, 'gender', 'string'),
    (4, 'birth_date', 'date'), (5, 'birth_place', 'string'), (6, 'nationality', 'string'), (7, 'description', 'string'),
    (8, 'active_start', 'date'), (9, 'active_end', 'date'), (10, 'province', 'string'), (11, 'region', 'string'),
    (12, 'country', 'string'), (13, 'latitude', 'double'), (14, 'longitude', 'double')) p(position, column_name, data_type)
    USING (column_name)
GROUP BY p.position, p.column_name, p.data_type
