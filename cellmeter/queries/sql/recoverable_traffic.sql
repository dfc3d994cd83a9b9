SELECT phone,
       count(*) AS rejected_lines,
       count(numbers[1] + numbers[2]) AS recoverable_lines,
       coalesce(sum(numbers[1] + numbers[2]), 0)::BIGINT AS recoverable_flow
FROM (
    SELECT phone,
           [TRY_CAST(regexp_extract(translate(field, '０１２３４５６７８９', '0123456789'),
                                    '^ *([+-]?[0-9]+)(\.0*)? *$', 1) AS BIGINT)
            FOR field IN [fields[-3], fields[-2]]] AS numbers
    FROM log_parsed
    WHERE field_count >= 5 AND (up_flow IS NULL OR down_flow IS NULL)
)
GROUP BY phone
