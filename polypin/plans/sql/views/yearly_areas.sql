SELECT iso2c AS iso2, obs_year, if(isnan(obs_value), NULL, obs_value) AS area_km2
FROM land_area
WHERE indicator_code = 'AG.LND.TOTL.K2' AND obs_year IN (2018, 2019)
