SELECT ((row_number() OVER (ORDER BY phone) - 1) * 16 // count(*) OVER ())::INTEGER AS shard,
       phone, up_flow, down_flow, total_flow
FROM phone_totals
