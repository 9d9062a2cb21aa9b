SELECT period, position, game_id, game_name, hours_watched, max_viewer_count, max_streamers_count
FROM game_boards
WHERE position <= 100
