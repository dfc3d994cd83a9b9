WITH requests AS (
    SELECT * FROM first_arrivals WHERE phone IS NOT NULL AND started_at IS NOT NULL AND site <> ''
)
SELECT failure.flow_id, failure.phone, failure.site, retry.flow_id AS retry_flow_id,
       (epoch_us(retry.started_at) - epoch_us(failure.started_at)) // 1000 AS wait_ms
FROM requests AS failure
LEFT JOIN requests AS retry
    ON retry.phone = failure.phone AND retry.site = failure.site AND retry.status < 400
    AND retry.started_at > failure.started_at AND retry.started_at <= failure.started_at + INTERVAL 60 SECOND
WHERE failure.status >= 400
QUALIFY row_number() OVER (PARTITION BY failure.flow_id ORDER BY retry.started_at, retry.flow_id) = 1
