SELECT
    poll_ts,
    page_no,
    CASE
        WHEN state <> 'complete' THEN 'failed'
        WHEN walked THEN 'used'
        ELSE 'ignored'
    END AS verdict,
    records::INTEGER AS records
FROM judged_pages
