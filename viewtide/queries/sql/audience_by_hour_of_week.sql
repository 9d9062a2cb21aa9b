WITH
placed AS (
    SELECT
        *,
        timezone('America/Chicago', timezone('UTC', timestamp)) AS wall_clock,
        isodow(wall_clock)::INTEGER AS weekday,
        hour(wall_clock)::INTEGER AS local_hour
    FROM clean
),
cells AS (SELECT weekday, local_hour, count(DISTINCT timestamp) AS polls FROM placed GROUP BY ALL)
SELECT
    language, weekday, local_hour, polls,
    sum(coalesce(viewer_count, 0)) / polls AS avg_viewers,
    count(*) / polls AS avg_streams
FROM placed
JOIN cells USING (weekday, local_hour)
GROUP BY language, weekday, local_hour, polls
