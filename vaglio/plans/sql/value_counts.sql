-- Rows per raw track language, missing as one NULL group.
-- uses: raw_tracks
SELECT "language" AS value, CAST(count(*) AS BIGINT) AS count FROM raw_tracks GROUP BY "language"
