-- The artist quality report as section, item, count rows.
-- uses: cast_artist_cells, validate_artists
, missing AS (SELECT 'missing_values' AS section, column_name AS item, CAST(count(*) FILTER (WHERE is_missing) AS BIGINT) AS n
    FROM cast_artist_cells GROUP BY column_name HAVING count(*) FILTER (WHERE is_missing) > 0),
dups AS (SELECT 'duplicate_rows' AS section, 'all' AS item,
    CAST((SELECT count(*) FROM cast_artists) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM cast_artists)) AS BIGINT) AS n),
unchecked AS (SELECT 'not_validated' AS section, item, CAST(0 AS BIGINT) AS n FROM (VALUES ('id_author'), ('name'), ('birth_place'), ('nationality'), ('description'), ('province'), ('country')) v(item)),
ruled AS (SELECT * FROM (VALUES ('gender'), ('longitude'), ('latitude'), ('birth_date'), ('active_start'), ('active_end'), ('region')) v(item)),
invalid AS (SELECT 'invalid' AS section, r.item, CAST(count(v.row_id) AS BIGINT) AS n FROM ruled r LEFT JOIN validate_artists v ON v.column_name = r.item GROUP BY r.item)
SELECT * FROM missing UNION ALL SELECT * FROM dups UNION ALL SELECT * FROM unchecked UNION ALL SELECT * FROM invalid
