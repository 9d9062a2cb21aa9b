SELECT
    poll_ts, page_no, record_no, id, user_id, user_name, game_id, game_name, title, viewer_count,
    started_at, tags, is_mature
FROM page_records
