SELECT
    time_bucket(INTERVAL 15 MINUTE, timestamp) - to_minutes(back) AS window_start,
    game_id,
    count(*) AS observations,
    round(sum(viewer_count) * 0.25)::BIGINT AS hours_watched
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM clean)
GROUP BY ALL
