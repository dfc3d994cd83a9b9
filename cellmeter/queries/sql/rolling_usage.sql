SELECT phone, log_day, day_flow,
       (sum(day_flow) OVER trailing_week)::BIGINT AS week_flow,
       (count(*) OVER trailing_week)::INTEGER AS active_days,
       (sum(day_flow) OVER (PARTITION BY phone, date_trunc('month', log_day) ORDER BY log_day))::BIGINT AS month_flow
FROM phone_days
WINDOW trailing_week AS (PARTITION BY phone ORDER BY log_day RANGE INTERVAL 6 DAY PRECEDING)
