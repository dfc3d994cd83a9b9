WITH checked AS (
    SELECT report_line_id, phone, total_flow,
           stored_total <> ''
               AND TRY_CAST(regexp_extract(stored_total, '^[+-]?[0-9]+$') AS BIGINT) IS DISTINCT FROM total_flow
               AS is_stale,
           count(*) OVER (PARTITION BY report_month, phone) > 1 AS is_repeated,
           phone < lag(phone) OVER (PARTITION BY report_month, file_path ORDER BY report_line_id) AS is_break
    FROM report_entries
)
SELECT report_month, count(*) AS line_count, count(*) - count(phone) AS rejected_lines,
       count(*) FILTER (WHERE is_stale) AS stale_lines,
       count(DISTINCT phone) FILTER (WHERE is_repeated) AS repeated_phones,
       count(*) FILTER (WHERE is_break) AS order_breaks,
       coalesce(sum(total_flow), 0)::BIGINT AS total_flow
FROM totals_lines LEFT JOIN checked USING (report_line_id)
GROUP BY report_month
