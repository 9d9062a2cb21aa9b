SELECT
    strftime(timezone('America/Chicago', timezone('UTC', poll_ts)), '%Y/%-m/%-d/%Y-%m-%d_%H-%M-%S')
        AS landing_key,
    poll_ts AS timestamp,
    id AS stream_id,
    user_id, user_login, user_name, game_id, game_name, title, viewer_count, started_at, language,
    is_mature
FROM page_records
WHERE walked
