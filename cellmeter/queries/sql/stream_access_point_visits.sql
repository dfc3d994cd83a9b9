WITH marked AS (
    SELECT *, CASE WHEN started_at <= lag(started_at) OVER in_time + INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS opens
    FROM flows
    WHERE phone IS NOT NULL AND started_at IS NOT NULL AND access_point <> ''
    WINDOW in_time AS (PARTITION BY phone, access_point ORDER BY started_at)
)
SELECT phone, access_point, min(started_at) AS first_at, max(started_at) AS last_at,
       count(*) AS record_count, sum(bytes)::BIGINT AS total_flow
FROM (SELECT *, sum(opens) OVER (PARTITION BY phone, access_point ORDER BY started_at) AS visit_no FROM marked)
GROUP BY phone, access_point, visit_no
