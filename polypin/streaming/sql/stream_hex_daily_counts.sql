SELECT
    id AS cell_id,
    make_timestamp(epoch_us(lastinterpreted))::DATE AS day,
    count(*) FILTER (published_at <= lastinterpreted + INTERVAL 24 HOURS) AS on_time,
    count(*) FILTER (published_at > lastinterpreted + INTERVAL 24 HOURS) AS late
FROM covering JOIN messages USING (lat, lon)
WHERE layer = 'hex5' AND NOT is_deleted
GROUP BY ALL
