SELECT phone, up_flow, down_flow, total_flow, row_number() OVER (ORDER BY total_flow DESC, phone) AS line_pos
FROM phone_totals
