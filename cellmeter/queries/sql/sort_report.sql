SELECT row_number() OVER (ORDER BY total_flow DESC, phone, up_flow) AS line_pos,
       phone, up_flow, down_flow, total_flow
FROM report_entries
