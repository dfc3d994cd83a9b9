WITH log_split AS (
    SELECT *, CASE WHEN rtrim(line, chr(9)) = '' THEN [] ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS fields
    FROM log_lines
),
log_parsed AS (
    SELECT *,
           CAST(len(fields) AS INTEGER) AS field_count,
           fields[2] AS phone,
           TRY_CAST(regexp_extract(fields[-3], '^[+-]?[0-9]+$') AS BIGINT) AS up_flow,
           TRY_CAST(regexp_extract(fields[-2], '^[+-]?[0-9]+$') AS BIGINT) AS down_flow,
           TRY_CAST(regexp_extract(fields[2], '^[-+0-9][0-9]{2}') AS INTEGER) AS prefix_number
    FROM log_split
),
log_records AS (
    SELECT *,
           up_flow + down_flow AS total_flow,
           CASE WHEN prefix_number BETWEEN 130 AND 139 THEN 0
                WHEN prefix_number BETWEEN 150 AND 159 THEN 1
                WHEN prefix_number BETWEEN 180 AND 189 THEN 2
                WHEN prefix_number IS NOT NULL THEN 3 END AS bucket
    FROM log_parsed
    WHERE field_count >= 5 AND up_flow IS NOT NULL AND down_flow IS NOT NULL
),
phone_totals AS (
    SELECT phone, bucket, count(*) AS line_count,
           sum(up_flow)::BIGINT AS up_flow, sum(down_flow)::BIGINT AS down_flow, sum(total_flow)::BIGINT AS total_flow
    FROM log_records
    GROUP BY phone, bucket
),
report_parsed AS (
    SELECT *,
           split_part(line, chr(9), 1) AS phone,
           TRY_CAST(regexp_extract(split_part(line, chr(9), 2), '^[+-]?[0-9]+$') AS BIGINT) AS up_flow,
           TRY_CAST(regexp_extract(split_part(line, chr(9), 3), '^[+-]?[0-9]+$') AS BIGINT) AS down_flow,
           split_part(line, chr(9), 4) AS stored_total
    FROM totals_lines
),
report_entries AS (
    SELECT *, up_flow + down_flow AS total_flow
    FROM report_parsed
    WHERE up_flow IS NOT NULL AND down_flow IS NOT NULL
),
-- Instants become plain UTC timestamps, so that nothing depends on the session's time zone.
flows AS (
    SELECT * REPLACE (make_timestamp(epoch_us(started_at)) AS started_at,
                      make_timestamp(epoch_us(received_at)) AS received_at),
           coalesce(up_flow, 0) AS up_bytes,
           coalesce(down_flow, 0) AS down_bytes,
           coalesce(up_flow, 0) + coalesce(down_flow, 0) AS bytes,
           translate(split_part(host, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS site
    FROM flow_records
),
first_arrivals AS (
    SELECT * FROM flows QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY received_at) = 1
),
latest_versions AS (
    SELECT *, min(received_at) OVER (PARTITION BY flow_id) AS first_received_at
    FROM flows
    QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY received_at DESC) = 1
),
phone_days AS (
    SELECT phone, started_at::DATE AS log_day,
           sum(up_bytes)::BIGINT AS up_flow, sum(down_bytes)::BIGINT AS down_flow, sum(bytes)::BIGINT AS day_flow
    FROM flows
    WHERE phone IS NOT NULL AND started_at IS NOT NULL
    GROUP BY ALL
)
