-- The fifteen most frequent raw artist provinces, missing labelled nan.
-- uses: raw_artists
, counts AS (SELECT coalesce(province, 'nan') AS label, CAST(count(*) AS BIGINT) AS count FROM raw_artists GROUP BY 1),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY count DESC, label) AS INT) AS position, label, count FROM counts)
SELECT position, label, count FROM ranked WHERE position <= 15
