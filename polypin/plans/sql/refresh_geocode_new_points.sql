WITH seen AS (
    SELECT lat, lon, 'removed' AS change FROM points
    UNION
    SELECT lat, lon, 'added' FROM merged_records
)
SELECT id AS area_id, lat, lon, if(count(*) = 2, 'kept', min(change)) AS change
FROM covering JOIN seen USING (lat, lon)
WHERE layer = 'protected'
GROUP BY id, lat, lon
