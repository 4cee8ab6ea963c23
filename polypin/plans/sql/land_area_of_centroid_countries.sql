SELECT *, (area_km2 >= 10000) IS TRUE AS large_enough
FROM yearly_areas WHERE iso2 IN (SELECT iso2 FROM centroid_table)
