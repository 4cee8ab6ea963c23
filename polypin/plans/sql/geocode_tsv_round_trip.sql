SELECT area_id, area_name, listed_on, lat, lon
FROM covering JOIN points USING (lat, lon) JOIN protected_areas ON id = area_id
WHERE layer = 'protected'
