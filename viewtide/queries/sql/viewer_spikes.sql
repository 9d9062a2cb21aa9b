SELECT stream_id, timestamp, viewers, list_sort(recent)[2] AS baseline
FROM (
    SELECT
        stream_id,
        timestamp,
        max(viewer_count) AS viewers,
        list(viewers) OVER (
            PARTITION BY stream_id ORDER BY timestamp ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
        ) AS recent
    FROM clean
    WHERE stream_id IS NOT NULL AND viewer_count >= 0
    GROUP BY stream_id, timestamp
)
WHERE len(recent) = 3 AND viewers >= 3 * baseline AND viewers >= baseline + 50
