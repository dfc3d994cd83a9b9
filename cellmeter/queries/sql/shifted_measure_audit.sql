WITH shifted AS (
    SELECT f[2] AS phone,
           TRY_CAST(regexp_extract(f[8], '^[+-]?[0-9]+$') AS BIGINT) AS eighth,
           TRY_CAST(regexp_extract(f[9], '^[+-]?[0-9]+$') AS BIGINT) AS ninth,
           TRY_CAST(regexp_extract(f[10], '^[+-]?[0-9]+$') AS BIGINT) AS tenth
    FROM (SELECT string_split(line, chr(9)) AS f FROM log_lines)
    WHERE len(f) >= 11 AND array_to_string(f[11:], '') = ''
)
SELECT phone, count(*) AS shifted_lines, sum(eighth + ninth)::BIGINT AS counted_flow,
       sum(ninth + tenth)::BIGINT AS true_flow, sum(tenth - eighth)::BIGINT AS missed_flow
FROM shifted
WHERE eighth IS NOT NULL AND ninth IS NOT NULL AND tenth IS NOT NULL
GROUP BY phone
