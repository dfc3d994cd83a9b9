SELECT date_trunc('hour', started_at) AS hour_start, phone, count(*) AS record_count,
       sum(up_bytes)::BIGINT AS up_flow, sum(down_bytes)::BIGINT AS down_flow, sum(bytes)::BIGINT AS total_flow
FROM flows
WHERE phone IS NOT NULL AND received_at < date_trunc('hour', started_at) + INTERVAL 3 HOUR
GROUP BY ALL
