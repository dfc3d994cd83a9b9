WITH deliveries AS (
    SELECT file_path, received_at,
           coalesce(sum(up_flow + down_flow) FILTER (field_count >= 5), 0) AS total_flow
    FROM log_parsed
    GROUP BY file_path, received_at
),
pairs AS (
    SELECT file_path, received_at, lag(received_at) OVER w AS previous_at,
           (total_flow - lag(total_flow) OVER w)::BIGINT AS flow_change
    FROM deliveries
    WINDOW w AS (PARTITION BY file_path ORDER BY received_at)
    QUALIFY previous_at IS NOT NULL
),
later AS (SELECT file_path, received_at, line FROM pairs JOIN log_lines USING (file_path, received_at)),
earlier AS (
    SELECT p.file_path, p.received_at, l.line
    FROM pairs p JOIN log_lines l ON l.file_path = p.file_path AND l.received_at = p.previous_at
),
added AS (SELECT file_path, received_at, count(*) AS lines FROM (FROM later EXCEPT ALL FROM earlier) GROUP BY ALL),
removed AS (SELECT file_path, received_at, count(*) AS lines FROM (FROM earlier EXCEPT ALL FROM later) GROUP BY ALL)
SELECT file_path,
       make_timestamp(epoch_us(received_at)) AS received_at,
       make_timestamp(epoch_us(previous_at)) AS previous_at,
       coalesce(added.lines, 0) AS added_lines,
       coalesce(removed.lines, 0) AS removed_lines,
       flow_change,
       CASE WHEN added_lines > 0 AND removed_lines > 0 THEN 'rewritten'
            WHEN added_lines > 0 THEN 'extended'
            WHEN removed_lines > 0 THEN 'shortened'
            ELSE 'same' END AS change
FROM pairs
LEFT JOIN added USING (file_path, received_at)
LEFT JOIN removed USING (file_path, received_at)
