WITH RECURSIVE visits AS MATERIALIZED (
    SELECT DISTINCT dense_rank() OVER (ORDER BY phone, started_at::DATE) AS basket, site
    FROM flows WHERE phone IS NOT NULL AND started_at IS NOT NULL AND site <> ''
),
common AS MATERIALIZED (
    SELECT *, max(basket) OVER () AS all_baskets, count(*) OVER (PARTITION BY site) AS uses
    FROM visits QUALIFY uses >= greatest(10, all_baskets / 500)
),
-- Each basket of a frequent set extends it by the basket's later sites.
grown AS (
    SELECT basket, all_baskets, site AS last_site, site AS site_set, 1 AS set_size, uses AS basket_count,
           uses / all_baskets AS by_chance
    FROM common
    UNION ALL
    SELECT basket, all_baskets, site, site_set || '/' || site, set_size + 1,
           count(*) OVER (PARTITION BY site_set, site) AS together, by_chance * uses / all_baskets
    FROM grown JOIN common USING (basket, all_baskets)
    WHERE site > last_site QUALIFY together >= greatest(10, all_baskets / 500)
)
SELECT DISTINCT site_set, set_size, basket_count, basket_count / all_baskets AS support, support / by_chance AS lift
FROM grown
