-- Years from birth to activity start, half-even to one decimal.
-- uses: cast_artists
SELECT row_id, round_even(CAST(date_diff('day', birth_date, active_start) AS DOUBLE) / 365.25, 1) AS starting_age
FROM cast_artists
