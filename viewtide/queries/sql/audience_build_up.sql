WITH
observations AS (
    SELECT stream_id, timestamp, max(viewer_count) AS viewers, min(started) AS started
    FROM clean
    WHERE stream_id IS NOT NULL AND viewer_count >= 0
    GROUP BY ALL
),
placed AS (
    SELECT
        stream_id,
        viewers,
        viewers / nullif(max(viewers) OVER broadcast, 0) AS share_of_peak,
        greatest(epoch_us(timestamp) - epoch_us(min(started) OVER broadcast), 0) AS age
    FROM observations
    WINDOW broadcast AS (PARTITION BY stream_id)
)
SELECT
    age // 900000000 * 15 AS minutes_live,
    count(*) AS observations,
    avg(viewers) AS avg_viewers,
    avg(share_of_peak) AS avg_share_of_peak
FROM placed
GROUP BY minutes_live
