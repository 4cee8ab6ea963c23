SELECT
    lat, lon, iso3, county_id,
    coalesce(countries, 0) AS countries, coalesce(counties, 0) AS counties
FROM points LEFT JOIN point_tags USING (lat, lon)
