-- Birth and activity-start dates parsed strictly.
-- uses: cast_artists
SELECT row_id, birth_date, active_start FROM cast_artists
