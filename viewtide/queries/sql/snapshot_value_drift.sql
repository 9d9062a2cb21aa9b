WITH
dated AS (
    SELECT
        timestamp::DATE AS poll_date,
        dense_rank() OVER (ORDER BY timestamp::DATE) AS day_no,
        stream_id, user_id, user_login, user_name, game_id, game_name, started_at, language,
        viewer_count::VARCHAR AS viewer_count,
        is_mature::VARCHAR AS is_mature
    FROM all_rows
    WHERE layout <> 'paged' AND timestamp IS NOT NULL
),
cells AS (
    FROM dated
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (poll_date, day_no))))
),
shares AS (
    SELECT
        day_no,
        column_name,
        value,
        count(*) / sum(count(*)) OVER (PARTITION BY day_no, column_name) AS share
    FROM cells
    GROUP BY day_no, column_name, value
),
drifts AS (
    SELECT day_no, column_name, sum(abs(change)) / 2 AS drift
    FROM (
        SELECT day_no, column_name, value, sum(share) AS change
        FROM (FROM shares UNION ALL SELECT day_no + 1, column_name, value, -share FROM shares)
        GROUP BY ALL
    )
    WHERE day_no > 1
    GROUP BY ALL
)
SELECT
    poll_date,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_rows,
    count(*) FILTER (value = '') AS empty_rows,
    count(DISTINCT value) AS distinct_values,
    drift
FROM cells
LEFT JOIN drifts USING (day_no, column_name)
GROUP BY ALL
