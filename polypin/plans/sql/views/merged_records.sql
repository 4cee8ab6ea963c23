-- The records as they are after the whole change feed.
WITH versions AS (
    SELECT occurrence_id, lat, lon, lastinterpreted, update_id, is_deleted FROM messages
    UNION ALL
    SELECT occurrence_id, lat, lon, lastinterpreted, NULL, false FROM records
)
SELECT occurrence_id, lat, lon
FROM versions
QUALIFY NOT is_deleted AND row_number() OVER (
    PARTITION BY occurrence_id ORDER BY lastinterpreted DESC, update_id DESC NULLS LAST
) = 1
