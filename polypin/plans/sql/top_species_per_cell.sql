WITH counted AS (
    SELECT id AS cell_id, specieskey, count(*) AS records
    FROM covered_records JOIN point_tags USING (lat, lon)
    WHERE layer = 'hex5' AND specieskey IS NOT NULL AND NOT near_centroid
    GROUP BY id, specieskey
)
SELECT
    cell_id,
    row_number() OVER (PARTITION BY cell_id ORDER BY records DESC, specieskey)::INTEGER AS rank,
    specieskey, records,
    records / sum(records) OVER (PARTITION BY cell_id) AS share
FROM counted
QUALIFY rank <= 5
