SELECT occurrence_id, datasetkey, specieskey, lat, lon
FROM records WHERE usable AND lat BETWEEN -30 AND 0 AND abs(lon) BETWEEN 170 AND 180
