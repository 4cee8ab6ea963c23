WITH counted AS (
    SELECT
        datasetkey,
        count(*) AS records,
        count(*) FILTER (usable) AS located,
        count(*) FILTER (near_centroid) AS near_centroid,
        count(*) FILTER (near_institution) AS near_institution,
        count(*) FILTER (near_centroid OR near_institution) AS suspect
    FROM records LEFT JOIN point_tags USING (lat, lon)
    GROUP BY datasetkey
)
SELECT *, suspect / nullif(located, 0) AS suspect_share, rank() OVER (ORDER BY suspect DESC) AS rank
FROM counted
