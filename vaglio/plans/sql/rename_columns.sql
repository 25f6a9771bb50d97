-- Rows per raw track language under report names, missing as one NULL group.
-- uses: raw_tracks
SELECT "language" AS "language", CAST(count(*) AS BIGINT) AS n_tracks FROM raw_tracks GROUP BY "language"
