SELECT
    type, basisofrecord,
    count(*) AS matches,
    count(DISTINCT occurrence_id) AS occurrences,
    count(DISTINCT id) AS institutions,
    count(DISTINCT occurrence_id) FILTER (lat = site_lat AND lon = site_lon) AS at_address
FROM covered_records JOIN institution_sites USING (id)
WHERE layer = 'institution'
GROUP BY ALL
