WITH lagged AS (
    SELECT *, epoch_us(received_at) - epoch_us(started_at) AS lag_us,
           max(CASE WHEN started_at <= received_at THEN started_at END) OVER (
               PARTITION BY ip ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS newest_before
    FROM flows
    WHERE ip IS NOT NULL
)
SELECT ip, received_at::DATE AS received_day, count(*) AS record_count,
       count(*) FILTER (WHERE started_at IS NULL) AS untimed_records,
       count(*) FILTER (WHERE lag_us < 0) AS ahead_records,
       count(*) FILTER (WHERE lag_us > 3600000000) AS late_records,
       floor(max(lag_us) / 1000)::BIGINT AS max_lag_ms,
       count(*) FILTER (WHERE newest_before > started_at + INTERVAL 10 MINUTE) AS overtaken_records
FROM lagged
GROUP BY ALL
