SELECT log_day, phone, up_flow, down_flow, day_flow AS total_flow,
       row_number() OVER (PARTITION BY log_day ORDER BY day_flow DESC, phone) AS line_pos
FROM phone_days
