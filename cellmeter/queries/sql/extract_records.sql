SELECT entry_id, field_count, phone, up_flow, down_flow, total_flow, bucket FROM log_records
