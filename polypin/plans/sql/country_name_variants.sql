SELECT iso2c, iso3c, variant, count(response_id) AS times_asked
FROM name_variants LEFT JOIN gazetteer_responses ON variant = asked_name
GROUP BY ALL
