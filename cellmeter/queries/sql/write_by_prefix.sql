SELECT bucket, phone, up_flow, down_flow, total_flow FROM phone_totals WHERE bucket IS NOT NULL
