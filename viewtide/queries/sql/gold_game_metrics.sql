SELECT
    timestamp, game_id, game_name,
    count(*) FILTER (user_id IS NOT NULL) AS total_streamers,
    sum(viewer_count)::BIGINT AS total_viewer_count
FROM bronze
WHERE started IS NOT NULL
GROUP BY ALL
