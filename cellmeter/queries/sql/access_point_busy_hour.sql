WITH hours AS (
    SELECT access_point, date_trunc('hour', started_at) AS busy_hour,
           sum(bytes)::BIGINT AS busy_flow, count(DISTINCT phone) AS busy_phones
    FROM flows
    WHERE started_at IS NOT NULL AND access_point <> ''
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY access_point) AS active_hours,
       (sum(busy_flow) OVER (PARTITION BY access_point))::BIGINT AS total_flow
FROM hours
QUALIFY row_number() OVER (PARTITION BY access_point ORDER BY busy_flow DESC, busy_hour) = 1
