SELECT phone, coalesce(sum(total_flow) FILTER (WHERE received_at IS NULL), 0)::BIGINT AS opening_flow,
       sum(up_flow)::BIGINT AS up_flow, sum(down_flow)::BIGINT AS down_flow, sum(total_flow)::BIGINT AS total_flow,
       make_timestamp(epoch_us(max(received_at))) AS last_received_at
FROM (
    SELECT phone, up_flow, down_flow, total_flow, received_at FROM log_records
    UNION ALL
    SELECT phone, up_flow, down_flow, total_flow, NULL FROM report_entries
)
GROUP BY phone
