WITH listings AS (
    SELECT lat, lon, area_id, listed_on, delisted_on
    FROM covering JOIN protected_areas ON layer = 'protected' AND id = area_id
), counted AS (
    SELECT
        specieskey,
        count(DISTINCT occurrence_id) AS records,
        count(DISTINCT occurrence_id) FILTER (area_id IS NOT NULL) AS inside_ever,
        count(DISTINCT occurrence_id) FILTER (
            area_id IS NOT NULL AND (listed_on > eventdate OR delisted_on <= eventdate) IS NOT TRUE
        ) AS inside_then
    FROM records LEFT JOIN listings USING (lat, lon)
    WHERE usable AND specieskey IS NOT NULL AND eventdate IS NOT NULL
    GROUP BY specieskey
)
SELECT *, inside_then / records AS share_then FROM counted
