SELECT if(layer = 'hex5', 5, 6) AS res, id AS cell_id, lat, lon
FROM covering JOIN points USING (lat, lon)
WHERE layer IN ('hex5', 'hex6')
