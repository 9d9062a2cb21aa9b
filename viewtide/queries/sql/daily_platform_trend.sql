WITH
polls AS (SELECT timestamp, sum(coalesce(viewer_count, 0)) AS viewers FROM clean GROUP BY ALL),
days AS (
    SELECT
        timestamp::DATE AS poll_date,
        round(sum(coalesce(viewer_count, 0)) * 0.25)::BIGINT AS hours_watched,
        max(viewers)::BIGINT AS peak_viewers,
        first(timestamp ORDER BY viewers DESC, timestamp) AS peak_at,
        count(DISTINCT user_id) AS streamers,
        count(DISTINCT stream_id) AS broadcasts
    FROM clean
    JOIN polls USING (timestamp)
    GROUP BY ALL
)
SELECT days.*, days.hours_watched - earlier.hours_watched AS weekly_change
FROM days
LEFT JOIN days AS earlier ON earlier.poll_date = days.poll_date - 7
