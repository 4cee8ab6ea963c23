SELECT
    stated_iso2,
    if(list_contains(iso2_codes, stated_iso2), stated_iso2, list_min(iso2_codes)) AS found_iso2,
    count(*) AS records, count(DISTINCT datasetkey) AS datasets
FROM records LEFT JOIN point_tags USING (lat, lon)
WHERE usable
GROUP BY ALL
