SELECT
    occurrence_id,
    CASE WHEN NOT usable THEN 'unusable'
         WHEN lat = 0 AND lon = 0 THEN 'zero'
         WHEN near_centroid THEN 'centroid'
         WHEN near_institution THEN 'institution'
         WHEN NOT list_contains(iso2_codes, stated_iso2) THEN 'wrong_country'
         ELSE 'kept' END AS verdict
FROM records LEFT JOIN point_tags USING (lat, lon)
