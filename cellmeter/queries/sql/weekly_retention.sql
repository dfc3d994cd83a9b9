WITH weeks AS (
    SELECT phone, day_flow, date_trunc('week', log_day)::DATE AS week,
           date_trunc('week', min(log_day) OVER (PARTITION BY phone))::DATE AS cohort_week
    FROM phone_days
),
cohorts AS (SELECT cohort_week, count(DISTINCT phone) AS cohort_size FROM weeks GROUP BY cohort_week)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since, count(DISTINCT phone) AS active_phones,
       sum(day_flow)::BIGINT AS total_flow, count(DISTINCT phone) / cohort_size AS retention
FROM weeks JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
