WITH outcomes AS (
    SELECT *,
           CASE WHEN line IS NULL OR field_count < 5 THEN 'skipped'
                WHEN up_flow IS NULL OR down_flow IS NULL THEN 'rejected'
                ELSE 'accepted' END AS outcome
    FROM log_parsed
)
SELECT collector, file_path, make_timestamp(epoch_us(received_at)) AS received_at,
       count(*) AS line_count,
       count(*) FILTER (WHERE outcome = 'skipped') AS skipped_lines,
       count(*) FILTER (WHERE outcome = 'rejected') AS rejected_lines,
       count(*) FILTER (WHERE outcome = 'accepted') AS accepted_lines,
       count(*) FILTER (WHERE outcome = 'accepted' AND field_count <> 11) AS odd_width_lines,
       sum(CASE WHEN outcome = 'accepted' THEN up_flow + down_flow ELSE 0 END)::BIGINT AS total_flow
FROM outcomes
GROUP BY ALL
