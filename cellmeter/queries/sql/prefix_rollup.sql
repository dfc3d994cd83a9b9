SELECT CASE grouping(bucket, prefix) WHEN 0 THEN 'prefix' WHEN 1 THEN 'bucket' ELSE 'all' END AS grain,
       bucket, prefix, count(*) AS phone_count,
       coalesce(sum(up_flow), 0)::BIGINT AS up_flow, coalesce(sum(down_flow), 0)::BIGINT AS down_flow,
       coalesce(sum(total_flow), 0)::BIGINT AS total_flow
FROM (SELECT * REPLACE (coalesce(bucket, -1) AS bucket), left(phone, 3) AS prefix FROM phone_totals)
GROUP BY ROLLUP (bucket, prefix)
