SELECT
    game_id,
    row_number() OVER (PARTITION BY game_id ORDER BY viewer_sum DESC, user_id)::INTEGER AS position,
    user_id,
    viewer_sum,
    CASE WHEN sum(viewer_sum) OVER game > 0 THEN viewer_sum / sum(viewer_sum) OVER game END AS share
FROM (
    SELECT game_id, user_id, sum(coalesce(viewer_count, 0))::BIGINT AS viewer_sum
    FROM clean
    WHERE user_id IS NOT NULL AND game_id <> ''
    GROUP BY ALL
)
WINDOW game AS (PARTITION BY game_id)
QUALIFY position <= 10
