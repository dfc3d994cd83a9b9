WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY report_month ORDER BY total_flow DESC) AS phone_rank
    FROM (SELECT report_month, phone, sum(total_flow)::BIGINT AS total_flow FROM report_entries GROUP BY ALL)
),
months AS (
    SELECT report_month, lag(report_month) OVER (ORDER BY report_month) AS earlier_month
    FROM (SELECT DISTINCT report_month FROM ranked)
    QUALIFY earlier_month IS NOT NULL
),
own AS (SELECT ranked.* FROM ranked JOIN months USING (report_month)),
earlier AS (
    SELECT months.report_month, phone, total_flow AS previous_flow, phone_rank AS previous_rank
    FROM ranked JOIN months ON ranked.report_month = earlier_month
)
SELECT report_month, phone, total_flow, phone_rank, previous_flow, previous_rank,
       CASE WHEN previous_rank IS NULL THEN 'new'
            WHEN phone_rank IS NULL THEN 'gone'
            WHEN phone_rank < previous_rank THEN 'up'
            WHEN phone_rank > previous_rank THEN 'down'
            ELSE 'same' END AS movement
FROM own FULL JOIN earlier USING (report_month, phone)
