SELECT id, type, iso3, source, lat, lon
FROM covering JOIN points USING (lat, lon) JOIN institution_sites USING (id)
WHERE layer = 'institution'
