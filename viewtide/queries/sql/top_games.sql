SELECT
    * EXCLUDE (period, position),
    dense_rank() OVER by_hours::INTEGER AS rank_by_hours_watched,
    dense_rank() OVER by_peak::INTEGER AS rank_by_max_viewer
FROM game_boards
WHERE period = '$period'
WINDOW by_hours AS (ORDER BY hours_watched DESC), by_peak AS (ORDER BY max_viewer_count DESC)
