-- The occurrences with -0.0 as 0.0, and with the stated country tidied.
SELECT
    *,
    if(decimallatitude = 0, 0, decimallatitude) AS lat,
    if(decimallongitude = 0, 0, decimallongitude) AS lon,
    (isfinite(lat + lon) AND abs(lat) <= 90 AND abs(lon) <= 180) IS TRUE AS usable,
    nullif(upper(trim(countrycode, ' ')), '') AS stated_iso2
FROM occurrences
