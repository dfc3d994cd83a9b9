WITH top_errors AS (
    SELECT site, status AS top_error
    FROM flows
    WHERE status >= 400
    GROUP BY site, status
    QUALIFY row_number() OVER (PARTITION BY site ORDER BY count(*) DESC, status) = 1
)
SELECT site, count(*) AS record_count, count(*) FILTER (WHERE status >= 400) AS error_count,
       error_count / record_count AS error_rate,
       count(DISTINCT phone) FILTER (WHERE status >= 400) AS affected_phones, top_error
FROM flows LEFT JOIN top_errors USING (site)
WHERE site <> '' AND status IS NOT NULL
GROUP BY site, top_error
