SELECT
    layout, stream_id, user_id, user_login, user_name, game_id, game_name, title, viewer_count,
    started_at, language, tags, tag_ids, is_mature, timestamp, landed_at
FROM all_rows
WHERE layout <> 'paged'
