WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY regexp_replace(rtrim(line, chr(9)), '^\x{FEFF}', '')) AS copy_no
    FROM log_records
)
SELECT phone,
       count(*) FILTER (WHERE copy_no = 1) AS flow_count,
       (sum(up_flow) FILTER (WHERE copy_no = 1))::BIGINT AS up_flow,
       (sum(down_flow) FILTER (WHERE copy_no = 1))::BIGINT AS down_flow,
       (sum(total_flow) FILTER (WHERE copy_no = 1))::BIGINT AS total_flow,
       count(*) FILTER (WHERE copy_no > 1) AS repeat_lines,
       coalesce(sum(total_flow) FILTER (WHERE copy_no > 1), 0)::BIGINT AS repeat_flow
FROM numbered
GROUP BY phone
