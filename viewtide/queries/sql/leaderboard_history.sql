WITH boards AS (
    SELECT
        run_id,
        run_no,
        game_id,
        round(sum(coalesce(viewer_count, 0)) * 0.25)::BIGINT AS hours_watched,
        row_number() OVER (
            PARTITION BY run_id ORDER BY hours_watched DESC, game_id
        )::INTEGER AS position
    FROM clean
    JOIN good_runs ON landed_at <= run_at AND timestamp >= run_at - INTERVAL 168 HOUR
    WHERE game_id <> ''
    GROUP BY run_id, run_no, game_id
    QUALIFY position <= 100
)
SELECT
    boards.run_id, boards.position, boards.game_id, boards.hours_watched,
    earlier.position AS previous_position
FROM boards
LEFT JOIN boards AS earlier
    ON earlier.game_id = boards.game_id AND earlier.run_no = boards.run_no - 1
