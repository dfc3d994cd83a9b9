SELECT ip, time_bucket(INTERVAL 15 MINUTE, started_at) - to_minutes(minutes_back) AS window_start,
       count(*) AS record_count, count(*) FILTER (WHERE status >= 400) AS error_count,
       sum(up_bytes)::BIGINT AS up_flow, sum(down_bytes)::BIGINT AS down_flow, sum(bytes)::BIGINT AS total_flow
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM flows)
WHERE ip IS NOT NULL AND started_at IS NOT NULL
GROUP BY ALL
