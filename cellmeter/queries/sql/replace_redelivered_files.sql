SELECT phone, count(*) AS line_count,
       sum(up_flow)::BIGINT AS up_flow, sum(down_flow)::BIGINT AS down_flow, sum(total_flow)::BIGINT AS total_flow
FROM log_records
JOIN (SELECT file_path, max(received_at) AS received_at FROM log_lines GROUP BY file_path)
    USING (file_path, received_at)
GROUP BY phone
