WITH amounts AS (
    SELECT
        game_id,
        sum(viewer_count) AS amount,
        sum(amount) OVER (PARTITION BY game_id) AS total,
        sum(amount) OVER from_top - amount AS sum_above,
        row_number() OVER from_top - 1 AS count_above
    FROM clean
    WHERE user_id IS NOT NULL AND game_id <> '' AND viewer_count > 0
    GROUP BY game_id, user_id
    WINDOW from_top AS (PARTITION BY game_id ORDER BY amount DESC, user_id)
)
SELECT
    game_id,
    count(*) AS streamers,
    max(amount) / total AS top_share,
    count(*) FILTER (2 * sum_above < total) AS streamers_for_half,
    sum(sum_above - count_above * amount) / (streamers * total) AS gini
FROM amounts
GROUP BY game_id, total
