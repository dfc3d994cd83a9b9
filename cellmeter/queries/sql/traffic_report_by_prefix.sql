SELECT bucket, phone, up_flow, down_flow, total_flow,
       row_number() OVER (PARTITION BY bucket ORDER BY phone) AS line_pos
FROM phone_totals
WHERE bucket IS NOT NULL
