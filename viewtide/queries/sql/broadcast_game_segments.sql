SELECT
    stream_id,
    segment_no::INTEGER AS segment_no,
    game AS game_id,
    min(timestamp) AS first_seen,
    max(timestamp) AS last_seen,
    count(*) AS polls,
    max(viewers) AS peak_viewers
FROM (
    SELECT
        *,
        count(*) FILTER (game IS DISTINCT FROM previous_game)
            OVER (PARTITION BY stream_id ORDER BY timestamp) AS segment_no
    FROM games_on_air
)
GROUP BY ALL
