WITH cohorts AS (
    SELECT
        user_id,
        min(timestamp)::DATE AS cohort_date,
        count(*) OVER (PARTITION BY cohort_date) AS cohort_size
    FROM clean
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT
    cohort_date,
    (timestamp::DATE - cohort_date)::INTEGER AS day_offset,
    count(DISTINCT user_id) AS active_streamers,
    cohort_size,
    active_streamers / cohort_size AS retention
FROM clean
JOIN cohorts USING (user_id)
GROUP BY cohort_date, day_offset, cohort_size
