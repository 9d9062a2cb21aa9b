SELECT
    poll_ts,
    CASE
        WHEN state <> 'complete' THEN 'failed'
        WHEN NOT bool_or(walked) THEN 'empty'
        WHEN poll_ts < TIMESTAMP '2024-03-10 08:00:00' THEN 'skipped'
        ELSE 'landed'
    END AS outcome,
    if(state = 'complete', 200, 500) AS status_code,
    sum(if(walked, records, 0))::BIGINT AS landed_rows
FROM judged_pages
GROUP BY poll_ts, state
