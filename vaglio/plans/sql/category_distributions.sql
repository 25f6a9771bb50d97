-- Top values of gender, recoded province, language and the explicit flag.
-- uses: raw_artists, raw_tracks
, labelled AS (
    SELECT 'gender' AS field, 5 AS n, coalesce(gender, 'nan') AS label FROM raw_artists
    UNION ALL SELECT 'province', 15, coalesce(coalesce(p.code, a.province), 'nan') FROM raw_artists a LEFT JOIN province_codes p ON a.province = p.province
    UNION ALL SELECT 'language', 10, coalesce("language", 'nan') FROM raw_tracks
    UNION ALL SELECT 'explicit', 3, coalesce(explicit, 'nan') FROM raw_tracks),
counts AS (SELECT field, n, label, CAST(count(*) AS BIGINT) AS count FROM labelled GROUP BY field, n, label),
ranked AS (SELECT field, n, CAST(row_number() OVER (PARTITION BY field ORDER BY count DESC, label) AS INT) AS position, label, count FROM counts)
SELECT field, position, label, count FROM ranked WHERE position <= n
