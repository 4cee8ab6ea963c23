SELECT DISTINCT variant, lon, lat, iso2c AS iso2, iso3c AS iso3, 'gazetteer' AS source
FROM response_features JOIN name_variants ON parse_pattern = variant
WHERE radius = '301' AND lon IS NOT NULL AND lat IS NOT NULL
