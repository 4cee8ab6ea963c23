WITH versions AS (
    SELECT lat, lon, 1 AS step FROM merged_records
    UNION ALL
    SELECT lat, lon, -1 FROM records
)
SELECT
    admin_id, iso3,
    count(*) FILTER (step = 1) AS occurrences,
    coalesce(sum(step), 0)::BIGINT AS net_change
FROM admin_areas
LEFT JOIN covering ON layer = 'country' AND id = admin_id
LEFT JOIN versions USING (lat, lon)
WHERE admin_level = 'country'
GROUP BY admin_id, iso3
