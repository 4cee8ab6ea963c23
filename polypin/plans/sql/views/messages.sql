-- Each message of the change feed once.
SELECT DISTINCT
    update_id, occurrence_id, is_deleted, lastinterpreted, published_at,
    if(decimallatitude = 0, 0, decimallatitude) AS lat,
    if(decimallongitude = 0, 0, decimallongitude) AS lon
FROM occurrence_updates
