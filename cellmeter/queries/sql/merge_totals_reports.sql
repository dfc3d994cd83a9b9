SELECT *, row_number() OVER (ORDER BY total_flow DESC, phone) AS line_pos
FROM (
    SELECT phone,
           sum(up_flow)::BIGINT AS up_flow, sum(down_flow)::BIGINT AS down_flow, sum(total_flow)::BIGINT AS total_flow,
           count(DISTINCT report_month)::INTEGER AS month_count
    FROM report_entries
    GROUP BY phone
)
