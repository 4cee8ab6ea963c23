WITH listed AS (
    SELECT response_id, generate_subscripts(features, 1) AS feature_no, unnest(features) AS feature
    FROM response_documents
), parsed AS (
    SELECT
        *,
        try_cast(feature ->> '$.geometry.coordinates[0]' AS DOUBLE) AS x,
        try_cast(feature ->> '$.geometry.coordinates[1]' AS DOUBLE) AS y
    FROM listed
)
SELECT
    response_id,
    feature_no::INTEGER AS feature_no,
    feature ->> '$.properties.parsePattern' AS parse_pattern,
    feature ->> '$.properties.uncertaintyRadiusMeters' AS radius,
    if(isfinite(x), x, NULL) AS lon,
    if(isfinite(y), y, NULL) AS lat
FROM parsed
