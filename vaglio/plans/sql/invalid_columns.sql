-- Track columns with at least one violation.
-- uses: validate_tracks
SELECT DISTINCT column_name FROM validate_tracks
