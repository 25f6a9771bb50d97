-- Mean of six population z-scores: centroid, bpm, flux, swear ratio, loudness, rolloff.
-- uses: standardize, swear_ratio
, s AS (SELECT avg(swear_ratio) m, stddev_pop(swear_ratio) sd, min(swear_ratio) = max(swear_ratio) k FROM swear_ratio),
zs AS (SELECT row_id, CASE WHEN swear_ratio IS NULL THEN NULL WHEN k THEN 0.0 ELSE (swear_ratio - m) / sd END AS z FROM swear_ratio, s)
SELECT st.row_id, (1.0/6) * z_centroid + (1.0/6) * z_bpm + (1.0/6) * z_flux + (1.0/6) * zs.z + (1.0/6) * z_loudness + (1.0/6) * z_rolloff AS aggressiveness
FROM standardize st JOIN zs USING (row_id)
