SELECT grouping(network, category, status)::INTEGER AS rolled_up, network, category, status,
       count(*) AS record_count, count(DISTINCT phone) AS phone_count,
       sum(up_bytes)::BIGINT AS up_flow, sum(down_bytes)::BIGINT AS down_flow, sum(bytes)::BIGINT AS total_flow
FROM (
    SELECT * REPLACE (nullif(category, '') AS category),
           nullif(regexp_extract(access_point, '(?s):(.*)', 1), '') AS network
    FROM flows
)
GROUP BY CUBE (network, category, status)
HAVING count(*) > 0
