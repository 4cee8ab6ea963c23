SELECT source, count(*) AS matches
FROM covered_records JOIN centroid_sites USING (id)
WHERE layer = 'centroid'
GROUP BY source
