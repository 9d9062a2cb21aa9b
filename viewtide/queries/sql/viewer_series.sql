SELECT
    timestamp,
    strftime(timestamp, '%b %-d %H:%M') AS label,
    sum(viewer_count)::BIGINT AS total_viewers
FROM period_rows
WHERE period = 'week'
GROUP BY ALL
