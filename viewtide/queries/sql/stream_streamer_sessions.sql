WITH
stepped AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) AS pause
    FROM clean
    WHERE user_id IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 40 MINUTE) OVER (PARTITION BY user_id ORDER BY timestamp)
            AS session_no
    FROM stepped
)
SELECT
    user_id,
    min(timestamp) AS first_seen,
    max(timestamp) AS last_seen,
    count(*) AS observations,
    count(DISTINCT stream_id) AS broadcasts,
    max(viewer_count) AS peak_viewers
FROM numbered
GROUP BY user_id, session_no
