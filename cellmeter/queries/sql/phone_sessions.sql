WITH marked AS (
    SELECT *,
           CASE WHEN started_at <= lag(started_at) OVER (PARTITION BY phone ORDER BY started_at) + INTERVAL 30 MINUTE
                THEN 0 ELSE 1 END AS opens
    FROM flows
    WHERE phone IS NOT NULL AND started_at IS NOT NULL
)
SELECT phone, session_no, min(started_at) AS first_at, max(started_at) AS last_at,
       count(*) AS record_count, sum(bytes)::BIGINT AS total_flow
FROM (SELECT *, (sum(opens) OVER (PARTITION BY phone ORDER BY started_at))::BIGINT AS session_no FROM marked)
GROUP BY ALL
