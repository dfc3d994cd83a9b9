SELECT phone, up_flow, down_flow, total_flow FROM report_entries
