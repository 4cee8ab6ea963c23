SELECT iso2, iso3, source, lat, lon, occurrence_id
FROM covered_records JOIN centroid_sites USING (id)
WHERE layer = 'centroid'
