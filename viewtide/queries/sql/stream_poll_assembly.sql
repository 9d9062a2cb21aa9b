SELECT
    poll_ts,
    state,
    CASE WHEN state = 'complete' THEN count(*) FILTER (walked) END AS pages,
    CASE WHEN state = 'complete' THEN sum(if(walked, records, 0))::BIGINT END AS records
FROM judged_pages
GROUP BY poll_ts, state
