SELECT
    timestamp,
    sum(viewer_count)::BIGINT AS total_viewers,
    count(stream_id) AS total_streams,
    count(DISTINCT game_id) AS unique_games
FROM clean
GROUP BY ALL
