SELECT phone, up_flow, down_flow, total_flow, bucket FROM phone_totals
