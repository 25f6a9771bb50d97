-- Track months outside 1 to 12.
-- uses: cast_tracks
SELECT row_id, 'month' AS column_name, CASE WHEN "month" < 1 THEN 'too small month' ELSE 'too large month' END AS reason
FROM cast_tracks WHERE "month" < 1 OR "month" > 12
