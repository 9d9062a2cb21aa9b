SELECT poll_date, expectation, count(*) FILTER (met) AS passed, count(*) FILTER (NOT met) AS failed
FROM (
    SELECT
        timestamp::DATE AS poll_date,
        unnest(['valid_timestamp', 'valid_user_id', 'valid_started_at_timestamp']) AS expectation,
        unnest([true, true, started IS NOT NULL]) AS met
    FROM bronze
)
GROUP BY ALL
