-- Violations per track column, split into too small and too large.
-- uses: validate_tracks
SELECT column_name, CAST(count(*) AS BIGINT) AS n_violations,
    CAST(count(*) FILTER (WHERE starts_with(reason, 'too small')) AS BIGINT) AS n_too_small,
    CAST(count(*) FILTER (WHERE starts_with(reason, 'too large')) AS BIGINT) AS n_too_large
FROM validate_tracks GROUP BY column_name
