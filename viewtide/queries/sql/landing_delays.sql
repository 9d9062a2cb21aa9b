WITH
delayed AS (SELECT viewer_count, landed_at - timestamp AS delay FROM clean),
waits AS (SELECT unnest([15, 60, 360, 1440, 10080]) AS wait_minutes)
SELECT
    wait_minutes,
    count(*) FILTER (delay > to_minutes(wait_minutes)) AS missing_rows,
    missing_rows / nullif(count(delay), 0) AS missing_share,
    round(coalesce(sum(viewer_count) FILTER (delay > to_minutes(wait_minutes)), 0) * 0.25)::BIGINT
        AS missing_hours
FROM waits
LEFT JOIN delayed ON true
GROUP BY wait_minutes
