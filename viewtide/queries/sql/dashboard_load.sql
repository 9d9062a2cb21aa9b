SELECT
    'cards' AS panel,
    unnest([1, 2, 3]) AS position,
    unnest(['Current Viewers', 'Current Channels', 'Current Games']) AS name,
    unnest([total_viewers, total_streams, unique_games]) AS value
FROM platform_totals
WHERE period = 'latest'
UNION ALL
SELECT
    'series',
    row_number() OVER (ORDER BY timestamp)::INTEGER,
    strftime(timestamp, '%b %-d %H:%M'),
    sum(viewer_count)::BIGINT
FROM period_rows
WHERE period = 'week'
GROUP BY timestamp
UNION ALL
SELECT 'games', position, game_name, hours_watched
FROM game_boards
WHERE period = 'hour' AND position <= 100
UNION ALL
SELECT 'streamers', position, user_name, hours_watched
FROM streamer_boards
WHERE period = 'hour' AND position <= 1000
UNION ALL
SELECT subject || '_share', position, name, value FROM share_slices WHERE period = 'hour'
