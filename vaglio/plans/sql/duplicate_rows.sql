-- Raw track records equal to an earlier record in every column.
WITH packed AS (SELECT r.row_id, p AS k FROM tracks AS r, LATERAL (SELECT COLUMNS(* EXCLUDE (row_id)) FROM (SELECT r.*)) AS p),
keyed AS (SELECT row_id, min(row_id) OVER (PARTITION BY k) AS first_row_id FROM packed)
SELECT row_id, first_row_id FROM keyed WHERE row_id <> first_row_id
