WITH
curves AS (
    SELECT
        stream_id,
        count(*) AS polls,
        max(viewers) AS peak_viewers,
        avg(viewers) AS avg_viewers,
        first(timestamp ORDER BY viewers DESC, timestamp) FILTER (viewers IS NOT NULL) AS peak_at
    FROM (SELECT stream_id, timestamp, max(viewer_count) AS viewers FROM clean GROUP BY ALL)
    GROUP BY stream_id
)
SELECT
    stream_id,
    min(user_id) AS user_id,
    min(started) AS started_at,
    max(timestamp) AS last_seen,
    greatest((epoch_us(max(timestamp)) - epoch_us(min(started))) / 6e7, 0) AS minutes_live,
    polls, peak_viewers, avg_viewers, peak_at,
    count(DISTINCT nullif(game_id, '')) AS games
FROM clean
JOIN curves USING (stream_id)
GROUP BY ALL
