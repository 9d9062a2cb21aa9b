SELECT
    stream_id, timestamp, user_id, game_id, viewer_count, landed_at,
    count(*) OVER (PARTITION BY stream_id, timestamp) AS copies
FROM clean
WHERE stream_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY stream_id, timestamp ORDER BY landed_at DESC, viewer_count DESC, user_id, game_id
)
