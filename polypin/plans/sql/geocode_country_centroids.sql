SELECT id, iso2, iso3, source, lat, lon
FROM covering JOIN points USING (lat, lon) JOIN centroid_sites USING (id)
WHERE layer = 'centroid'
