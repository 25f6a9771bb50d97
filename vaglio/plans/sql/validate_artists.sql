-- Every violation of the seven artist rules.
-- uses: cast_artists
SELECT row_id, 'gender' AS column_name, 'value ''' || coalesce(gender, 'nan') || ''' not in allowed set' AS reason
FROM cast_artists WHERE gender IS NULL OR gender NOT IN ('M', 'F')
UNION ALL SELECT row_id, 'longitude', CASE WHEN longitude < -180 THEN 'too small longitude' ELSE 'too large longitude' END
FROM cast_artists WHERE longitude < -180 OR longitude > 180
UNION ALL SELECT row_id, 'latitude', CASE WHEN latitude < -90 THEN 'too small latitude' ELSE 'too large latitude' END
FROM cast_artists WHERE latitude < -90 OR latitude > 90
UNION ALL SELECT row_id, 'birth_date', CASE WHEN birth_date < DATE '1920-01-01' THEN 'too_old' ELSE 'too_young' END
FROM cast_artists WHERE birth_date < DATE '1920-01-01' OR birth_date > DATE '2025-06-30'
UNION ALL SELECT row_id, 'active_start', CASE WHEN active_start < DATE '1940-01-01' THEN 'too_old' ELSE 'too_young' END
FROM cast_artists WHERE active_start < DATE '1940-01-01' OR active_start > DATE '2025-06-30'
UNION ALL SELECT row_id, 'active_end', CASE WHEN active_end < DATE '1920-01-01' THEN 'too_old' ELSE 'too_young' END
FROM cast_artists WHERE active_end < DATE '1920-01-01' OR active_end > DATE '2025-06-30'
UNION ALL SELECT row_id, 'region', 'value ''' || coalesce(region, 'nan') || ''' not in allowed set'
FROM cast_artists WHERE region IS NULL OR region NOT IN ('Piemonte', 'Abruzzo', 'Toscana', 'Molise', 'Emilia-Romagna', 'Veneto', 'Friuli-Venezia-Giulia', 'Lombardia', 'Valle d''Aosta', 'Liguria', 'Marche', 'Lazio', 'Umbria', 'Campania', 'Sardegna', 'Sicilia', 'Calabria', 'Puglia', 'Basilicata', 'Trentino Alto Adige')
