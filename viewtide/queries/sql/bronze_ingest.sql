SELECT
    stream_id, user_id, user_login, user_name, game_id, game_name, viewer_count, started_at,
    language, timestamp, is_mature
FROM bronze
