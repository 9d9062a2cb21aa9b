SELECT
    user_id,
    row_number() OVER in_time::INTEGER AS version,
    name AS user_name,
    timestamp AS valid_from,
    lead(timestamp) OVER in_time AS valid_to
FROM (
    SELECT user_id, timestamp, min(user_name) AS name
    FROM clean
    WHERE user_id IS NOT NULL AND user_name IS NOT NULL
    GROUP BY user_id, timestamp
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY user_id ORDER BY timestamp)
)
WINDOW in_time AS (PARTITION BY user_id ORDER BY timestamp)
