WITH
dated AS (
    SELECT
        game_id,
        user_id,
        timestamp::DATE AS poll_date,
        coalesce(viewer_count, 0) AS viewers,
        sum(viewers) OVER (PARTITION BY poll_date) AS date_total
    FROM clean
),
by_genre AS (
    SELECT *, unnest(if(list_unique(genres) > 0, list_distinct(genres), ['Unknown'])) AS genre
    FROM dated
    LEFT JOIN game_catalog USING (game_id)
)
SELECT
    poll_date,
    genre,
    round(sum(viewers) * 0.25)::BIGINT AS hours_watched,
    count(DISTINCT game_id) AS games,
    count(DISTINCT user_id) AS streamers,
    CASE WHEN date_total > 0 THEN sum(viewers) / date_total END AS share
FROM by_genre
GROUP BY poll_date, genre, date_total
