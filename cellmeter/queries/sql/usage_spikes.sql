WITH centred AS (
    SELECT phone, log_day, day_flow, median(day_flow::DOUBLE) OVER (PARTITION BY phone) AS median_flow
    FROM phone_days
    QUALIFY count(*) OVER (PARTITION BY phone) >= 7
)
SELECT *, median(abs(day_flow - median_flow)) OVER (PARTITION BY phone) AS spread
FROM centred
QUALIFY spread > 0 AND day_flow > median_flow + 6 * spread
