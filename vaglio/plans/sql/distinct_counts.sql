-- Exact distinct non-missing values per raw track column, largest first.
-- uses: raw_tracks
, counts AS (
    SELECT name AS column_name, CAST(count(DISTINCT value) AS BIGINT) AS n_distinct
    FROM (SELECT * EXCLUDE (row_id) FROM raw_tracks) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    GROUP BY name)
SELECT column_name, n_distinct, CAST(row_number() OVER (ORDER BY n_distinct DESC, column_name) AS INT) AS position FROM counts
