WITH usual_categories AS (
    SELECT site, category AS usual
    FROM flows
    WHERE site <> '' AND category <> ''
    GROUP BY site, category
    QUALIFY row_number() OVER (PARTITION BY site ORDER BY count(*) DESC, category) = 1
),
filled AS (
    SELECT coalesce(nullif(category, ''), usual, '') AS category, bytes,
           CASE WHEN flows.category <> '' THEN 'logged' WHEN usual <> '' THEN 'filled' ELSE 'unknown' END AS origin
    FROM flows LEFT JOIN usual_categories USING (site)
)
SELECT category, origin, count(*) AS record_count, sum(bytes)::BIGINT AS total_flow FROM filled GROUP BY ALL
