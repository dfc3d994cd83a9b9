WITH steps AS (
    SELECT phone, lag(access_point) OVER in_order AS from_point, access_point AS to_point,
           started_at <= lag(started_at) OVER in_order + INTERVAL 30 MINUTE AS is_close
    FROM flows
    WHERE phone IS NOT NULL AND started_at IS NOT NULL AND access_point <> ''
    WINDOW in_order AS (PARTITION BY phone ORDER BY started_at, flow_id, received_at)
)
SELECT from_point, to_point, count(*) AS handover_count, count(DISTINCT phone) AS phone_count
FROM steps
WHERE is_close AND from_point <> to_point
GROUP BY ALL
