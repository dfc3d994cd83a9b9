SELECT entry_id, field_count, line FROM log_parsed WHERE field_count >= 5
