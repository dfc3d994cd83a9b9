SELECT category, (row_number() OVER (PARTITION BY category ORDER BY sum(bytes) DESC, site))::INTEGER AS site_rank,
       site, sum(bytes)::BIGINT AS total_flow, count(*) AS record_count, count(DISTINCT phone) AS phone_count
FROM flows
WHERE site <> '' AND category <> ''
GROUP BY category, site
QUALIFY site_rank <= 10
