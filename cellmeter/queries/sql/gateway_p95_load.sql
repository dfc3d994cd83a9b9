WITH used AS (
    SELECT ip, time_bucket(INTERVAL 5 MINUTE, started_at) AS slot, sum(bytes)::BIGINT AS slot_flow
    FROM flows
    WHERE ip IS NOT NULL AND started_at IS NOT NULL
    GROUP BY ALL
),
slots AS (
    SELECT ip, month::DATE AS log_month, unnest(range(month, month + INTERVAL 1 MONTH, INTERVAL 5 MINUTE)) AS slot
    FROM (SELECT DISTINCT ip, date_trunc('month', slot)::TIMESTAMP AS month FROM used)
)
SELECT ip, log_month, count(*)::INTEGER AS slot_count, count(slot_flow)::INTEGER AS used_slots,
       list_sort(list(coalesce(slot_flow, 0)))[(count(*) * 95 + 99) // 100] AS p95_flow,
       max(coalesce(slot_flow, 0)) AS peak_flow
FROM slots LEFT JOIN used USING (ip, slot)
GROUP BY ip, log_month
