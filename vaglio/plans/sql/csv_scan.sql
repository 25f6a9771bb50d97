-- The cleaned artists after a CSV round trip, empty text read back as NULL.
-- uses: cast_artists
SELECT * REPLACE (nullif(id_author, '') AS id_author, nullif(name, '') AS name, nullif(gender, '') AS gender,
    nullif(birth_place, '') AS birth_place, nullif(nationality, '') AS nationality, nullif(description, '') AS description,
    nullif(province, '') AS province, nullif(region, '') AS region, nullif(country, '') AS country)
FROM cast_artists
