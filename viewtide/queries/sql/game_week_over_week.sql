WITH weeks AS (
    SELECT
        game_id,
        timestamp >= period_start AS is_now,
        round(sum(coalesce(viewer_count, 0)) * 0.25)::BIGINT AS hours,
        dense_rank() OVER (PARTITION BY is_now ORDER BY hours DESC)::INTEGER AS place
    FROM clean
    JOIN periods ON timestamp >= period_start - INTERVAL 168 HOUR
    WHERE period = 'week' AND game_id <> ''
    GROUP BY game_id, is_now
)
SELECT
    game_id,
    coalesce(max(hours) FILTER (is_now), 0) AS hours_now,
    coalesce(max(hours) FILTER (NOT is_now), 0) AS hours_before,
    CASE WHEN hours_before > 0 THEN (hours_now - hours_before) / hours_before END AS growth,
    max(place) FILTER (is_now) AS rank_now,
    max(place) FILTER (NOT is_now) AS rank_before
FROM weeks
GROUP BY game_id
