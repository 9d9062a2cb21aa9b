SELECT
    stream_id, user_id, viewer_count, started_at, timestamp, landed_at,
    concat_ws(
        ',',
        CASE WHEN timestamp IS NULL THEN 'no_timestamp' END,
        CASE WHEN coalesce(stream_id, '') = '' THEN 'no_stream_id' END,
        CASE WHEN coalesce(user_id, '') = '' THEN 'no_user_id' END,
        CASE WHEN started IS NULL THEN 'bad_started_at' END,
        CASE WHEN coalesce(viewer_count, -1) < 0 THEN 'bad_viewer_count' END
    ) AS reasons
FROM landed
WHERE reasons <> ''
