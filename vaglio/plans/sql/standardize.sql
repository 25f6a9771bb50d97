-- Population z-scores of five audio measures; constant columns score 0.
-- uses: cleaned_tracks
, m AS (SELECT avg(centroid) mc, stddev_pop(centroid) sc, min(centroid) = max(centroid) kc,
    avg(bpm) mb, stddev_pop(bpm) sb, min(bpm) = max(bpm) kb, avg(flux) mf, stddev_pop(flux) sf, min(flux) = max(flux) kf,
    avg(loudness) ml, stddev_pop(loudness) sl, min(loudness) = max(loudness) kl,
    avg(rolloff) mr, stddev_pop(rolloff) sr, min(rolloff) = max(rolloff) kr FROM cleaned_tracks)
SELECT row_id,
    CASE WHEN centroid IS NULL THEN NULL WHEN kc THEN 0.0 ELSE (centroid - mc) / sc END AS z_centroid,
    CASE WHEN bpm IS NULL THEN NULL WHEN kb THEN 0.0 ELSE (bpm - mb) / sb END AS z_bpm,
    CASE WHEN flux IS NULL THEN NULL WHEN kf THEN 0.0 ELSE (flux - mf) / sf END AS z_flux,
    CASE WHEN loudness IS NULL THEN NULL WHEN kl THEN 0.0 ELSE (loudness - ml) / sl END AS z_loudness,
    CASE WHEN rolloff IS NULL THEN NULL WHEN kr THEN 0.0 ELSE (rolloff - mr) / sr END AS z_rolloff
FROM cleaned_tracks, m
