WITH spellings AS (
    SELECT
        iso2c, iso3c,
        unnest([genc_name, iso_name_en, cldr_short_en, cldr_variant_en, country_name_en]) AS variant
    FROM codelist
)
SELECT DISTINCT * FROM spellings
WHERE iso2c IS NOT NULL AND iso3c IS NOT NULL AND NOT contains(variant, '&')
