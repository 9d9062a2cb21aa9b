WITH polls AS (
    SELECT
        timestamp,
        list(DISTINCT stream_id) AS streams,
        coalesce(lag(streams) OVER (ORDER BY timestamp), []) AS streams_before
    FROM clean
    WHERE stream_id IS NOT NULL
    GROUP BY timestamp
)
SELECT
    timestamp,
    len(streams) AS live,
    len(streams) - len(list_intersect(streams, streams_before)) AS appeared,
    len(streams_before) - len(list_intersect(streams, streams_before)) AS disappeared
FROM polls
