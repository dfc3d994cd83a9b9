WITH instants AS (
    SELECT DISTINCT ip, started_at
    FROM flows
    WHERE ip IS NOT NULL AND started_at BETWEEN received_at - INTERVAL 30 DAY AND received_at + INTERVAL 30 DAY
)
SELECT ip, started_at AS silent_from, lead(started_at) OVER (PARTITION BY ip ORDER BY started_at) AS silent_until
FROM instants
QUALIFY coalesce(silent_until, max(started_at) OVER ()) > started_at + INTERVAL 6 HOUR
