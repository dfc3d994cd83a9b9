WITH typed AS (
    SELECT *,
           epoch_ms(TRY_CAST(regexp_extract(fields[1], '^\x{FEFF}?([0-9]{13})$', 1) AS BIGINT)) AS started_at,
           CASE WHEN field_count = 11 THEN fields END AS full_line
    FROM log_records
)
SELECT entry_id, started_at::DATE AS log_day, started_at, phone,
       nullif(full_line[3], '') AS access_point,
       nullif(full_line[4], '') AS ip,
       nullif(full_line[5], '') AS host,
       nullif(full_line[6], '') AS category,
       TRY_CAST(regexp_extract(full_line[7], '^[+-]?[0-9]+$') AS BIGINT) AS up_packets,
       TRY_CAST(regexp_extract(full_line[8], '^[+-]?[0-9]+$') AS BIGINT) AS down_packets,
       up_flow, down_flow,
       TRY_CAST(regexp_extract(fields[-1], '^[0-9]{3}$') AS INTEGER) AS status
FROM typed
