SELECT
    occurrence_id, iso3, county_id, cell_id, coalesce(areas, 0) AS areas,
    near_centroid IS TRUE AS near_centroid, near_institution IS TRUE AS near_institution
FROM records LEFT JOIN point_tags USING (lat, lon)
