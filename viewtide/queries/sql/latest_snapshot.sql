SELECT
    stream_id, timestamp, viewer_count, user_name, user_id, game_name, game_id, language,
    started AS started_at
FROM latest_rows
