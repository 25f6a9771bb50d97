-- All 14 artist columns cast; the cleaned artist table.
-- uses: raw_artists
SELECT
    row_id,
    "id_author" AS "id_author",
    "name" AS "name",
    "gender" AS "gender",
    CASE WHEN regexp_full_match("birth_date", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime("birth_date", '%Y-%m-%d') AS DATE) END AS "birth_date",
    "birth_place" AS "birth_place",
    "nationality" AS "nationality",
    "description" AS "description",
    CASE WHEN regexp_full_match("active_start", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime("active_start", '%Y-%m-%d') AS DATE) END AS "active_start",
    CASE WHEN regexp_full_match("active_end", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime("active_end", '%Y-%m-%d') AS DATE) END AS "active_end",
    "province" AS "province",
    "region" AS "region",
    "country" AS "country",
    CASE WHEN regexp_full_match("latitude", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST("latitude" AS DOUBLE)) THEN TRY_CAST("latitude" AS DOUBLE) END AS "latitude",
    CASE WHEN regexp_full_match("longitude", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST("longitude" AS DOUBLE)) THEN TRY_CAST("longitude" AS DOUBLE) END AS "longitude"
FROM raw_artists
