WITH
weights AS (
    SELECT
        timestamp,
        epoch_us(lead(timestamp) OVER (ORDER BY timestamp)) - epoch_us(timestamp) AS until_next,
        least(coalesce(until_next / 3.6e9, 0.25), 1) AS weight
    FROM (SELECT DISTINCT timestamp FROM clean)
),
numbered AS (
    SELECT
        *,
        coalesce(viewer_count, 0) AS viewers,
        row_number() OVER (
            PARTITION BY game_id, timestamp, stream_id ORDER BY viewers DESC
        ) AS copy_no
    FROM clean
)
SELECT
    game_id,
    sum(viewers) / 4 AS reported_hours,
    sum(viewers * weight) FILTER (copy_no = 1 OR stream_id IS NULL) AS corrected_hours
FROM numbered
JOIN weights USING (timestamp)
GROUP BY game_id
