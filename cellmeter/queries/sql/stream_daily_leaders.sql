SELECT log_day, (row_number() OVER (PARTITION BY log_day ORDER BY day_flow DESC, phone))::INTEGER AS day_rank,
       phone, day_flow AS total_flow
FROM phone_days
QUALIFY day_rank <= 10
