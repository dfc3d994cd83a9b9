SELECT *, greatest(running_flow - 10000000, 0)
          - lag(greatest(running_flow - 10000000, 0), 1, 0) OVER (PARTITION BY phone, usage_month ORDER BY item_no) AS charged_flow
FROM (
    SELECT flow_id, phone, usage_month, row_number() OVER in_time AS item_no, started_at::TIMESTAMPTZ AS started_at, item_flow,
           (sum(item_flow) OVER in_time)::BIGINT AS running_flow
    FROM (
        SELECT *, date_trunc('month', started_at)::DATE AS usage_month, coalesce(up_flow, 0) + coalesce(down_flow, 0) AS item_flow
        FROM latest_versions WHERE phone IS NOT NULL AND started_at IS NOT NULL
    )
    WINDOW in_time AS (PARTITION BY phone, usage_month ORDER BY started_at, flow_id)
)
