WITH RECURSIVE steps AS (
    SELECT phone, lag(access_point) OVER in_order AS a, access_point AS b,
           started_at <= lag(started_at) OVER in_order + INTERVAL 30 MINUTE AS is_close
    FROM flows
    WHERE phone IS NOT NULL AND started_at IS NOT NULL AND access_point <> ''
    WINDOW in_order AS (PARTITION BY phone ORDER BY started_at, flow_id, received_at)
),
links AS (
    SELECT a, b
    FROM (SELECT phone, a, b FROM steps WHERE is_close UNION SELECT phone, b, a FROM steps WHERE is_close)
    GROUP BY a, b
    HAVING count(*) >= 2
),
points AS (SELECT access_point, sum(bytes) AS bytes FROM flows WHERE access_point <> '' GROUP BY ALL),
reachable(access_point, other) AS (
    SELECT access_point, access_point FROM points
    UNION
    SELECT access_point, b FROM reachable JOIN links ON a = other
)
SELECT access_point, zone_name, count(*) OVER (PARTITION BY zone_name) AS zone_size,
       (sum(bytes) OVER (PARTITION BY zone_name))::BIGINT AS zone_flow
FROM points JOIN (SELECT access_point, min(other) AS zone_name FROM reachable GROUP BY ALL) USING (access_point)
