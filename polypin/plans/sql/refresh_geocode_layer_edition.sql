WITH editions AS (
    SELECT
        area_id,
        (listed_on > '2015-01-01' OR delisted_on <= '2015-01-01') IS NOT TRUE AS in_old,
        (listed_on > '2024-01-01' OR delisted_on <= '2024-01-01') IS NOT TRUE AS in_new
    FROM protected_areas
)
SELECT
    occurrence_id,
    count(*) FILTER (in_old) AS areas_before,
    count(*) FILTER (in_new) AS areas_after,
    count(*) FILTER (in_new AND NOT in_old) AS gained,
    count(*) FILTER (in_old AND NOT in_new) AS lost
FROM covered_records JOIN editions ON layer = 'protected' AND id = area_id
GROUP BY occurrence_id
HAVING gained + lost > 0
