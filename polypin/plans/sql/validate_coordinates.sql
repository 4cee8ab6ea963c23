SELECT
    datasetkey,
    CASE WHEN (isnan(lat) OR isnan(lon)) IS NOT FALSE THEN 'missing'
         WHEN abs(lat) >= 10000 OR abs(lon) >= 10000 THEN 'unrepresentable'
         WHEN NOT usable THEN 'out_of_range'
         ELSE 'usable' END AS verdict,
    count(*) AS records,
    count(*) / sum(count(*)) OVER (PARTITION BY datasetkey) AS share
FROM records
GROUP BY datasetkey, verdict
