SELECT phone, line_count, up_flow, down_flow, total_flow FROM phone_totals
