-- Each response as a JSON object, or null if it isn't one, and its list of features.
SELECT
    response_id,
    if(json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL) AS document,
    json_extract(document, '$.resultSet.features[*]') AS features
FROM gazetteer_responses
