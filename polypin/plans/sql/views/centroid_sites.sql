SELECT
    row_number() OVER (ORDER BY iso2, iso3, source, lon, lat) AS id,
    iso2, iso3, source, lat AS site_lat, lon AS site_lon
FROM centroid_table
WHERE area_km2 >= 10000 AND abs(lat) < 89 AND abs(lon) <= 180
