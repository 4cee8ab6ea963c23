SELECT
    CASE grouping(iso3, admin_id) WHEN 0 THEN 'county' WHEN 1 THEN 'country' ELSE 'world' END
        AS scope,
    iso3, admin_id,
    count(DISTINCT occurrence_id) AS occurrences, count(DISTINCT specieskey) AS species
FROM admin_areas LEFT JOIN covered_records ON layer = 'county' AND id = admin_id
WHERE admin_level = 'county'
GROUP BY ROLLUP (iso3, admin_id)
