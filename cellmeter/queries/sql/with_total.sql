SELECT entry_id, up_flow, down_flow, total_flow FROM log_records
