SELECT
    iso3, specieskey,
    count(DISTINCT occurrence_id) AS records,
    min(eventdate) AS first_date, max(eventdate) AS last_date,
    count(*) OVER (PARTITION BY specieskey) = 1 AS only_here
FROM covered_records JOIN admin_areas ON layer = 'country' AND id = admin_id
WHERE specieskey IS NOT NULL
GROUP BY iso3, specieskey
