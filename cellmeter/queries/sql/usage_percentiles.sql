WITH placed AS (
    SELECT coalesce(bucket, -1) AS bucket, total_flow,
           count(*) OVER (PARTITION BY bucket ORDER BY total_flow) * 100 // count(*) OVER (PARTITION BY bucket)
               AS percent_covered
    FROM phone_totals
)
SELECT bucket, count(*) AS phone_count,
       min(total_flow) FILTER (WHERE percent_covered >= 50) AS p50_flow,
       min(total_flow) FILTER (WHERE percent_covered >= 90) AS p90_flow,
       min(total_flow) FILTER (WHERE percent_covered >= 99) AS p99_flow,
       max(total_flow) AS max_flow
FROM placed
GROUP BY bucket
