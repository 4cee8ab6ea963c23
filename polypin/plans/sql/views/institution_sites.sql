SELECT
    row_number() OVER (ORDER BY institution_id) AS id,
    institution_type AS type, country AS iso3, source_name AS source,
    decimallatitude AS site_lat, decimallongitude AS site_lon
FROM institutions
-- Parquet statistics leave NaN out, so DuckDB may skip a range check that NaN would fail.
WHERE isfinite(site_lat + site_lon) AND abs(site_lat) < 89 AND abs(site_lon) <= 180
