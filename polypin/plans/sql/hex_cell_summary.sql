WITH cells AS (SELECT DISTINCT layer, id FROM layer_edges WHERE layer LIKE 'hex%')
SELECT
    layer[4:]::INTEGER AS res, id AS cell_id,
    count(occurrence_id) AS occurrences,
    count(DISTINCT (lat, lon)) FILTER (usable) AS points,
    count(DISTINCT datasetkey) AS datasets,
    min(eventdate) AS first_date, max(eventdate) AS last_date
FROM cells LEFT JOIN covered_records USING (layer, id)
GROUP BY layer, id
