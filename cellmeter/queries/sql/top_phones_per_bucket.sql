SELECT bucket, (rank() OVER (PARTITION BY bucket ORDER BY total_flow DESC))::INTEGER AS bucket_rank,
       phone, up_flow, down_flow, total_flow
FROM phone_totals
WHERE bucket IS NOT NULL
QUALIFY bucket_rank <= 10
