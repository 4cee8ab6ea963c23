WITH countries AS (
    SELECT DISTINCT lat, lon, iso3
    FROM covering JOIN admin_areas ON layer = 'country' AND id = admin_id
)
SELECT
    coalesce(iso3, 'unmatched') AS folder,
    count(*) AS records, count(DISTINCT datasetkey) AS datasets,
    min(occurrence_id) AS first_id, max(occurrence_id) AS last_id
FROM records LEFT JOIN countries USING (lat, lon)
GROUP BY folder
