WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY site) AS audience
    FROM (SELECT DISTINCT site, phone FROM flows WHERE site <> '' AND phone IS NOT NULL)
),
pairs AS (
    SELECT a.site, b.site AS other_site, count(*) AS shared_phones,
           count(*) / (a.audience + b.audience - count(*)) AS similarity
    FROM audiences AS a JOIN audiences AS b ON a.phone = b.phone AND a.site <> b.site
    GROUP BY a.site, b.site, a.audience, b.audience
    HAVING count(*) >= 3
)
SELECT site, other_site,
       (row_number() OVER (PARTITION BY site ORDER BY similarity DESC, other_site))::INTEGER AS similar_rank,
       shared_phones, similarity
FROM pairs
QUALIFY similar_rank <= 5
