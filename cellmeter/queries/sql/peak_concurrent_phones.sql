WITH starts AS (
    SELECT DISTINCT ip, phone, started_at FROM flows WHERE ip IS NOT NULL AND phone IS NOT NULL
),
online AS (
    SELECT instant.ip, instant.started_at AS peak_at, count(DISTINCT other.phone) AS peak_phones
    FROM starts AS instant
    JOIN starts AS other
        ON other.ip = instant.ip
        AND other.started_at <= instant.started_at
        AND instant.started_at < other.started_at + INTERVAL 5 MINUTE
    GROUP BY ALL
)
SELECT ip, peak_at::DATE AS log_day, peak_phones, peak_at
FROM online
QUALIFY row_number() OVER (PARTITION BY ip, peak_at::DATE ORDER BY peak_phones DESC, peak_at) = 1
