SELECT
    date_trunc('hour', timestamp) AS hour_start,
    coalesce(genres[1], 'Unknown') AS genre,
    coalesce(timestamp::DATE - released_on BETWEEN 0 AND 90, false) AS new_release,
    count(*) AS observations,
    round(sum(viewer_count) * 0.25)::BIGINT AS hours_watched
FROM clean
LEFT JOIN game_catalog USING (game_id)
GROUP BY ALL
