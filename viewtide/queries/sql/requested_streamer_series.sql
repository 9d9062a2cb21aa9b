SELECT term, timestamp, sum(viewer_count)::BIGINT AS total_viewers
FROM (SELECT *, unnest(list_distinct(['', user_name])) AS term FROM period_rows)
WHERE period = 'week'
    AND term IN (SELECT coalesce(term, '') FROM dashboard_requests WHERE kind = 'series')
GROUP BY ALL
