WITH running AS (
    SELECT phone, date_trunc('month', received_at)::DATE AS usage_month, received_at,
           sum(bytes) OVER (PARTITION BY phone, date_trunc('month', received_at) ORDER BY received_at) AS used
    FROM flows
    WHERE phone IS NOT NULL
)
SELECT phone, usage_month, cap_percent, min(received_at) AS reached_at,
       arg_min(used, received_at)::BIGINT AS used_flow
FROM (SELECT *, unnest([80, 100]) AS cap_percent FROM running)
WHERE used >= 10000000 // 100 * cap_percent
GROUP BY ALL
