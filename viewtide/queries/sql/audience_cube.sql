SELECT
    grouping(poll_date, game_id, language)::INTEGER AS rolled_up,
    poll_date, game_id, language,
    count(*) AS observations,
    count(DISTINCT user_id) AS streamers,
    round(sum(viewer_count) * 0.25)::BIGINT AS hours_watched
FROM (SELECT *, timestamp::DATE AS poll_date FROM clean)
GROUP BY CUBE (poll_date, game_id, language)
HAVING observations > 0
