WITH silver AS (SELECT * FROM bronze WHERE started IS NOT NULL)
SELECT 'bronze' AS dataset, count(*) AS row_count, NULL::BIGINT AS hours_watched FROM bronze
UNION ALL
SELECT 'silver', count(*), NULL FROM silver
UNION ALL
SELECT 'gold_game_metrics', count(*), NULL
FROM (SELECT DISTINCT timestamp, game_id, game_name FROM silver)
UNION ALL
SELECT 'unique_streamers', count(*), NULL FROM (SELECT DISTINCT user_name FROM silver)
UNION ALL
SELECT 'latest_stream_metrics', 1, NULL
UNION ALL
SELECT 'latest_stream_metrics_' || period, 1, hours_watched
FROM periods JOIN platform_totals USING (period)
UNION ALL
SELECT 'top_games_' || period, count(position), sum(hours_watched)::BIGINT
FROM periods LEFT JOIN game_boards USING (period)
GROUP BY period
UNION ALL
SELECT 'top_streamers_' || period, count(position), sum(hours_watched)::BIGINT
FROM periods LEFT JOIN streamer_boards USING (period)
GROUP BY period
