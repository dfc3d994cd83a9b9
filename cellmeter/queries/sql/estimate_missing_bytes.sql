WITH current AS (SELECT * REPLACE (coalesce(category, '') AS category) FROM latest_versions),
moments AS (
    SELECT category, sum(down_packets::HUGEINT * down_flow) AS products,
           sum(down_packets::HUGEINT * down_packets) AS squares
    FROM current
    WHERE down_packets > 0 AND down_flow >= 0
    GROUP BY category
)
SELECT flow_id,
       coalesce(products / squares, (SELECT sum(products) / sum(squares) FROM moments)) AS bytes_per_packet,
       coalesce(products / squares, (SELECT sum(products) / sum(squares) FROM moments)) * down_packets
           AS estimated_down_flow
FROM current LEFT JOIN moments USING (category)
WHERE down_flow IS NULL
