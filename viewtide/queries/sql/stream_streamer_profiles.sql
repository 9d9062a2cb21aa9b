SELECT
    user_id,
    first(user_name ORDER BY timestamp DESC, user_name) FILTER (user_name IS NOT NULL) AS user_name,
    min(timestamp) AS first_seen,
    max(timestamp) AS last_seen,
    count(*) AS observations,
    max(viewer_count) AS max_viewers,
    round(sum(viewer_count) * 0.25)::BIGINT AS hours_watched
FROM clean
WHERE user_id IS NOT NULL
GROUP BY user_id
