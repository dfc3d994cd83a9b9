WITH cleaned AS (
    SELECT *, regexp_replace(translate(phone, '０１２３４５６７８９ -"', '0123456789'), '^(\+86|0086)', '') AS digits
    FROM phone_totals
)
SELECT CASE WHEN regexp_full_match(digits, '[0-9]+') THEN digits ELSE phone END AS clean_phone,
       count(*) AS spellings,
       sum(up_flow)::BIGINT AS up_flow, sum(down_flow)::BIGINT AS down_flow, sum(total_flow)::BIGINT AS total_flow
FROM cleaned
GROUP BY clean_phone
