-- Artist rows missing more than half of their 14 fields.
-- uses: cast_artist_cells
SELECT row_id, CAST(sum(is_missing::INT) AS INT) AS missing_count, round_even(sum(is_missing::INT) / count(*), 3) AS missing_pct
FROM cast_artist_cells GROUP BY row_id HAVING round_even(sum(is_missing::INT) / count(*), 3) > 0.5
