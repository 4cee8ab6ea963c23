WITH candidates AS (
    SELECT iso2, iso3, lon, lat, source FROM gazetteer_centroids
    UNION ALL
    SELECT iso2, iso3, centroid_lon, centroid_lat, 'countryref'
    FROM countryref WHERE place_type = 'country'
), latest AS (
    SELECT iso2, arg_max(area_km2, obs_year) AS area_km2
    FROM yearly_areas WHERE area_km2 IS NOT NULL GROUP BY iso2
)
SELECT iso2, iso3, lon, lat, source, title AS country_name, area_km2
FROM candidates JOIN country_list USING (iso2, iso3) LEFT JOIN latest USING (iso2)
WHERE title IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)
