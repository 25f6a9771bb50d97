-- Per cast track row with gaps: gap count and share of the 45 columns.
-- uses: cast_track_cells
SELECT row_id, CAST(sum(is_missing::INT) AS INT) AS missing_count, round_even(sum(is_missing::INT) / count(*), 3) AS missing_pct
FROM cast_track_cells GROUP BY row_id HAVING sum(is_missing::INT) > 0
