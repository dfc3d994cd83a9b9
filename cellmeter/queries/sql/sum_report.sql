SELECT phone, concat_ws(chr(9), phone, up_flow, down_flow, total_flow) AS report_line,
       row_number() OVER (ORDER BY phone) AS line_pos
FROM phone_totals
