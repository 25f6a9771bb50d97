-- The five track rows with the highest share of gaps, ties by row id.
-- uses: row_missingness
SELECT CAST(row_number() OVER (ORDER BY missing_pct DESC, row_id) AS INT) AS position, row_id, missing_count, missing_pct
FROM row_missingness ORDER BY missing_pct DESC, row_id LIMIT 5
