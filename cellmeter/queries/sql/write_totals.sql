SELECT row_number() OVER (ORDER BY phone) AS line_pos,
       concat_ws(chr(9), phone, up_flow, down_flow, total_flow) AS line
FROM phone_totals
