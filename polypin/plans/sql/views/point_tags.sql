-- What covers each coordinate that anything covers.
SELECT
    lat, lon,
    min(iso3) FILTER (layer = 'country') AS iso3,
    list(iso2) FILTER (layer = 'country') AS iso2_codes,
    min(id) FILTER (layer = 'county') AS county_id,
    min(id) FILTER (layer = 'hex6') AS cell_id,
    count(*) FILTER (layer = 'country') AS countries,
    count(*) FILTER (layer = 'county') AS counties,
    count(*) FILTER (layer = 'protected') AS areas,
    bool_or(layer = 'centroid') AS near_centroid,
    bool_or(layer = 'institution') AS near_institution
FROM covering LEFT JOIN admin_areas ON layer = admin_level AND id = admin_id
GROUP BY lat, lon
