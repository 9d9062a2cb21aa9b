WITH week AS (SELECT * FROM period_rows WHERE period = 'week' AND user_name <> '')
SELECT
    user_name,
    timestamp,
    strftime(timestamp, '%b %-d %H:%M') AS label,
    sum(viewer_count)::BIGINT AS total_viewers
FROM week
WHERE user_name = (
    SELECT user_name FROM week GROUP BY user_name ORDER BY sum(viewer_count) DESC, user_name LIMIT 1
)
GROUP BY ALL
