SELECT row_number() OVER (ORDER BY hours_watched DESC, game_id, game_name)::INTEGER AS position, *
FROM (
    SELECT game_id, game_name, round(sum(viewer_count) * 0.25)::BIGINT AS hours_watched
    FROM all_rows
    JOIN periods ON timestamp >= period_start
    WHERE layout = 'paged' AND started IS NOT NULL AND period = 'week'
    GROUP BY ALL
)
QUALIFY position <= 100
