SELECT
    previous_game AS from_game_id,
    game AS to_game_id,
    count(*) AS switches,
    count(DISTINCT stream_id) AS broadcasts,
    sum(viewers - previous_viewers)::BIGINT AS viewer_change
FROM games_on_air
WHERE game <> previous_game
GROUP BY ALL
