SELECT
    timestamp, game_id, game_name,
    count(*) FILTER (user_id IS NOT NULL) AS total_streamers,
    sum(viewer_count)::BIGINT AS total_viewer_count
FROM all_rows
WHERE layout <> 'paged' AND timestamp IS NOT NULL AND started IS NOT NULL
GROUP BY ALL
