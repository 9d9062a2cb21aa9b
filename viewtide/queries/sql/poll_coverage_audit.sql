WITH
logged AS (
    SELECT
        time_bucket(INTERVAL 15 MINUTE, make_timestamp(epoch_us(poll_ts))) AS slot,
        count(*) AS all_runs,
        count(*) FILTER (status_code = 200) AS successes
    FROM poll_log
    GROUP BY ALL
),
arrived AS (
    SELECT
        time_bucket(INTERVAL 15 MINUTE, timestamp) AS slot,
        count(*) AS total,
        count(*) FILTER (landed_at > timestamp + INTERVAL 15 MINUTE) AS late
    FROM landed
    GROUP BY ALL
)
SELECT
    slot,
    coalesce(all_runs, 0) AS runs,
    coalesce(successes, 0) AS good_runs,
    coalesce(total, 0) AS row_count,
    coalesce(late, 0) AS late_rows,
    CASE
        WHEN all_runs IS NULL THEN 'not_run'
        WHEN successes = 0 THEN 'failed'
        WHEN total IS NULL THEN 'no_rows'
        WHEN successes > 1 THEN 'doubled'
        WHEN late > 0 THEN 'late'
        ELSE 'ok'
    END AS status
FROM (SELECT unnest(generate_series(min(slot), max(slot), INTERVAL 15 MINUTE)) AS slot FROM logged)
LEFT JOIN logged USING (slot)
LEFT JOIN arrived USING (slot)
