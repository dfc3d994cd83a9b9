WITH dated AS (SELECT *, coalesce(started_at, received_at)::DATE AS day FROM flows),
matches AS (
    SELECT * FROM (SELECT DISTINCT phone FROM flows) JOIN number_blocks ON starts_with(phone, prefix)
),
chosen AS (
    SELECT phone, day, carrier AS holder, area AS home
    FROM (SELECT DISTINCT phone, day FROM dated) JOIN matches USING (phone)
    WHERE valid_from <= day
    QUALIFY row_number() OVER (
        PARTITION BY phone, day ORDER BY length(prefix) DESC, valid_from DESC, block_id DESC
    ) = 1
)
SELECT coalesce(holder, '(none)') AS carrier, coalesce(home, '(none)') AS area,
       count(*) AS record_count, count(DISTINCT phone) AS phone_count,
       sum(up_bytes)::BIGINT AS up_flow, sum(down_bytes)::BIGINT AS down_flow, sum(bytes)::BIGINT AS total_flow
FROM dated LEFT JOIN chosen USING (phone, day)
GROUP BY ALL
