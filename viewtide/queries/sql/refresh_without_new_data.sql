WITH refreshes AS (
    SELECT period, (SELECT as_of FROM clock) + delay AS as_of, period_start + delay AS since
    FROM (SELECT *, unnest([to_hours(0), to_hours(6)]) AS delay FROM periods)
)
SELECT
    as_of,
    period,
    sum(viewer_count)::BIGINT AS total_viewers,
    count(stream_id) AS total_streams,
    count(DISTINCT game_id) AS unique_games,
    round(total_viewers * 0.25)::BIGINT AS hours_watched
FROM refreshes
LEFT JOIN clean ON timestamp >= since
GROUP BY as_of, period
