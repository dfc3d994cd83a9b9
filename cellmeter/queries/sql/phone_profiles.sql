WITH top_categories AS (
    SELECT phone, category AS top_category
    FROM flows
    WHERE category <> ''
    GROUP BY phone, category
    QUALIFY row_number() OVER (PARTITION BY phone ORDER BY sum(bytes) DESC, category) = 1
),
homes AS (
    SELECT phone, access_point AS home_access_point
    FROM flows
    WHERE access_point <> ''
    GROUP BY phone, access_point
    QUALIFY row_number() OVER (PARTITION BY phone ORDER BY count(*) DESC, access_point) = 1
)
SELECT phone, count(*) AS record_count, sum(bytes)::BIGINT AS total_flow,
       count(DISTINCT started_at::DATE)::INTEGER AS active_days, count(DISTINCT nullif(site, '')) AS site_count,
       top_category, home_access_point
FROM flows LEFT JOIN top_categories USING (phone) LEFT JOIN homes USING (phone)
WHERE phone IS NOT NULL
GROUP BY ALL
