WITH earlier AS (
    SELECT id, occurrence_id, [lat, lon] AS old_place FROM covered_records WHERE layer = 'hex5'
), later AS (
    SELECT id, occurrence_id, [lat, lon] AS new_place
    FROM covering JOIN merged_records USING (lat, lon) WHERE layer = 'hex5'
)
SELECT
    id AS cell_id,
    count(old_place) AS records_before,
    count(new_place) AS records_after,
    count(*) FILTER (old_place IS NULL) AS entered,
    count(*) FILTER (new_place IS NULL) AS departed,
    count(*) FILTER (old_place != new_place) AS moved_within
FROM earlier FULL JOIN later USING (id, occurrence_id)
GROUP BY ALL
