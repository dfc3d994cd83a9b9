SELECT phone, up_flow, down_flow, total_flow FROM phone_totals ORDER BY phone
