SELECT
    row_number() OVER (ORDER BY lat, lon) AS point_id, lat, lon,
    count(*) AS occurrences, min(occurrence_id) AS first_id
FROM records WHERE isfinite(lat + lon) AND abs(lat) < 10000 AND abs(lon) < 10000
GROUP BY lat, lon
