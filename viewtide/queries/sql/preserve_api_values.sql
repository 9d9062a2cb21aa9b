SELECT
    poll_ts AS timestamp,
    if(json_type(record, '$.id') = 'VARCHAR', id, NULL) AS stream_id,
    field_name,
    content ->> '$' AS value
FROM (
    SELECT *, unnest(json_keys(record)) AS field_name, unnest(record -> '$.*') AS content
    FROM page_records
    WHERE walked
)
WHERE json_type(content) <> 'NULL' AND CASE
    WHEN field_name = 'viewer_count' THEN
        json_type(content) NOT IN ('BIGINT', 'UBIGINT') OR viewer_count IS NULL
    WHEN field_name = 'is_mature' THEN json_type(content) <> 'BOOLEAN'
    WHEN field_name = 'tags' THEN
        json_type(content) <> 'ARRAY' OR NOT json_type(content, '$[*]') <@ ['VARCHAR', 'NULL']
    WHEN field_name IN (
        'id', 'user_id', 'user_login', 'user_name', 'game_id', 'game_name', 'title', 'started_at',
        'language'
    ) THEN json_type(content) <> 'VARCHAR'
    ELSE true
END
