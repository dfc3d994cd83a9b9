SELECT entry_id, bucket, phone, up_flow, down_flow, total_flow FROM log_records WHERE bucket IS NOT NULL
