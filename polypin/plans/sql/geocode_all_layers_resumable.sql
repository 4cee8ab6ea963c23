WITH standard(name, layer) AS (
    VALUES
        ('country_centroids', 'centroid'),
        ('institutions', 'institution'),
        ('hex_res5', 'hex5'),
        ('hex_res6', 'hex6')
), sizes AS (
    SELECT layer, count(DISTINCT id) AS polygons FROM layer_edges GROUP BY layer
)
SELECT
    name AS layer,
    coalesce(any_value(polygons), 0) AS polygons,
    count(DISTINCT (id, lat, lon)) FILTER (id IS NOT NULL) AS pair_rows,
    count(DISTINCT (lat, lon)) FILTER (id IS NOT NULL) AS points,
    count(DISTINCT occurrence_id) AS occurrences
FROM standard LEFT JOIN sizes USING (layer) LEFT JOIN covered_records USING (layer)
GROUP BY name
