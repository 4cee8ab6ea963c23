WITH readable AS (
    SELECT DISTINCT layer, id FROM outline_rings WHERE layer = 'protected'
), counted AS (
    SELECT
        id AS area_id,
        count(occurrence_id) AS occurrences,
        count(DISTINCT specieskey) AS species,
        count(*) FILTER (areas = 1) AS unshared
    FROM readable LEFT JOIN covered_records USING (layer, id) LEFT JOIN point_tags USING (lat, lon)
    GROUP BY id
)
SELECT area_id, occurrences, species, unshared
FROM protected_areas LEFT JOIN counted USING (area_id)
