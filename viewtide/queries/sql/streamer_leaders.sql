SELECT period, position, user_id, user_name, hours_watched, max_viewers
FROM streamer_boards
WHERE position <= 1000
