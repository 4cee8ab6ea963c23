SELECT response_id, feature_no, 'found' AS status, parse_pattern, radius, lon, lat
FROM response_features
UNION ALL
SELECT response_id, 0, if(document IS NULL, 'unreadable', 'empty'), NULL, NULL, NULL, NULL
FROM response_documents WHERE coalesce(len(features), 0) = 0
