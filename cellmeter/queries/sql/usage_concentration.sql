SELECT phone, total_flow, row_number() OVER down_the_report AS phone_pos,
       (sum(total_flow) OVER down_the_report)::BIGINT AS running_flow,
       sum(total_flow) OVER down_the_report / nullif(sum(total_flow) OVER (), 0) AS running_share,
       ceil(100 * row_number() OVER down_the_report / count(*) OVER ())::INTEGER AS top_percent
FROM phone_totals
WINDOW down_the_report AS (ORDER BY total_flow DESC, phone)
