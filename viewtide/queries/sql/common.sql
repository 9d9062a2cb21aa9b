-- Tables that many statements start from. Those that a statement does not use cost nothing.
WITH
clock AS (SELECT TIMESTAMP '2024-03-12 23:45:00' AS as_of),

periods AS (
    SELECT period, (SELECT as_of FROM clock) - to_hours(hours) AS period_start
    FROM (VALUES ('hour', 1), ('day', 24), ('week', 168)) AS lengths (period, hours)
),

parsed_pages AS (
    SELECT
        poll_ts,
        page_no,
        CASE WHEN json_type(doc) = 'OBJECT' THEN doc END AS page
    FROM (
        SELECT DISTINCT
            make_timestamp(epoch_us(poll_ts)) AS poll_ts,
            page_no,
            CASE WHEN json_valid(body) THEN body END AS doc
        FROM api_pages
    )
),

sized_pages AS (
    SELECT
        *,
        if(page IS NULL, NULL, coalesce(json_array_length(page, '$.data'), 0)) AS records
    FROM parsed_pages
),

-- Every page number from 1 to one past the stored pages, and how it ends a walk, if it does.
page_endings AS (
    SELECT
        poll_ts,
        page_no,
        CASE
            WHEN stored.page_no IS NULL THEN 'pending'
            WHEN page IS NULL THEN 'failed'
            WHEN records = 0 THEN 'complete'
            WHEN json_type(page, '$.pagination') IS DISTINCT FROM 'OBJECT' THEN 'failed'
            WHEN coalesce(json_extract_string(page, '$.pagination.cursor'), '') = '' THEN 'complete'
        END AS ending
    FROM (
        SELECT poll_ts, unnest(range(1, count(*) + 2)) AS page_no FROM sized_pages GROUP BY poll_ts
    )
    LEFT JOIN sized_pages AS stored USING (poll_ts, page_no)
),

judged_pages AS (
    SELECT *, state = 'complete' AND page_no BETWEEN 1 AND stop AND records > 0 AS walked
    FROM sized_pages
    JOIN (
        SELECT poll_ts, min(page_no) AS stop, arg_min(ending, page_no) AS state
        FROM page_endings
        WHERE ending IS NOT NULL
        GROUP BY poll_ts
    ) USING (poll_ts)
),

page_records AS (
    SELECT
        poll_ts,
        page_no,
        walked,
        record_no,
        record,
        unnest(from_json(record, '{
            "id": "VARCHAR", "user_id": "VARCHAR", "user_login": "VARCHAR", "user_name": "VARCHAR",
            "game_id": "VARCHAR", "game_name": "VARCHAR", "title": "VARCHAR",
            "viewer_count": "BIGINT", "started_at": "VARCHAR", "language": "VARCHAR",
            "tags": ["VARCHAR"], "is_mature": "BOOLEAN"
        }'))
    FROM (
        SELECT
            poll_ts,
            page_no,
            walked,
            unnest(range(1, records::BIGINT + 1))::INTEGER AS record_no,
            unnest(json_extract(page, '$.data[*]')) AS record
        FROM judged_pages
    )
),

-- Snapshot rows from all three origins, with the start parsed where it is valid ISO 8601.
all_rows AS NOT MATERIALIZED (
    SELECT
        *,
        CASE WHEN regexp_full_match(
            start_text,
            '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?'
        ) THEN
            CASE WHEN regexp_matches(start_text, ':.*[Z+-]')
                THEN make_timestamp(epoch_us(try_cast(start_text AS TIMESTAMPTZ)))
                ELSE try_cast(start_text AS TIMESTAMP)
            END
        END AS started
    FROM (
        SELECT *, regexp_replace(started_at, '^\s+|\s+\z', '', 'g') AS start_text
        FROM (
            SELECT 'current' AS layout, * REPLACE (
                make_timestamp(epoch_us(timestamp)) AS timestamp,
                make_timestamp(epoch_us(landed_at)) AS landed_at
            )
            FROM stream_snapshots
            UNION ALL BY NAME
            SELECT 'archived' AS layout, * REPLACE (
                make_timestamp(epoch_us(timestamp)) AS timestamp
            )
            FROM archived_snapshots
            UNION ALL BY NAME
            SELECT
                'paged' AS layout,
                poll_ts AS timestamp,
                game_id, game_name, viewer_count, started_at
            FROM page_records
            WHERE walked
        )
    )
),

landed AS (SELECT * FROM all_rows WHERE layout = 'current'),

clean AS (SELECT * FROM landed WHERE timestamp IS NOT NULL AND started IS NOT NULL),

bronze AS (SELECT * FROM landed WHERE timestamp::DATE >= (SELECT as_of::DATE - 7 FROM clock)),

period_rows AS (SELECT * FROM clean JOIN periods ON timestamp >= period_start),

latest_rows AS (SELECT * FROM clean WHERE timestamp = (SELECT max(timestamp) FROM clean)),

game_boards AS (
    SELECT
        period,
        game_id,
        game_name,
        round(sum(viewers) * 0.25)::BIGINT AS hours_watched,
        max(viewers)::BIGINT AS max_viewer_count,
        max(streamers) AS max_streamers_count,
        row_number() OVER (
            PARTITION BY period ORDER BY hours_watched DESC, game_id, game_name
        )::INTEGER AS position
    FROM (
        SELECT period, game_id, game_name, sum(viewer_count) AS viewers, count(user_id) AS streamers
        FROM period_rows
        GROUP BY period, game_id, game_name, timestamp
    )
    GROUP BY period, game_id, game_name
),

streamer_boards AS (
    SELECT
        period,
        user_id,
        user_name,
        round(sum(viewer_count) * 0.25)::BIGINT AS hours_watched,
        max(viewer_count) AS max_viewers,
        row_number() OVER (
            PARTITION BY period ORDER BY hours_watched DESC, user_id, user_name
        )::INTEGER AS position
    FROM period_rows
    GROUP BY period, user_id, user_name
),

-- The platform's totals for each period, and for the newest poll under the name 'latest'.
platform_totals AS (
    SELECT
        period,
        sum(viewer_count)::BIGINT AS total_viewers,
        count(stream_id) AS total_streams,
        count(DISTINCT game_id) AS unique_games,
        round(total_viewers * 0.25)::BIGINT AS hours_watched
    FROM (SELECT period FROM periods UNION ALL SELECT 'latest')
    LEFT JOIN (
        FROM period_rows UNION ALL BY NAME SELECT 'latest' AS period, * FROM latest_rows
    ) USING (period)
    GROUP BY period
),

leading_slices AS (
    SELECT 'game' AS subject, period, position, game_name AS name, hours_watched AS value
    FROM game_boards
    WHERE position <= 8
    UNION ALL
    SELECT 'streamer', period, position, user_name, hours_watched
    FROM streamer_boards
    WHERE position <= 8
),

share_slices AS (
    FROM leading_slices
    UNION ALL
    SELECT
        subject,
        period,
        (count(position) + 1)::INTEGER,
        'Other',
        (hours_watched - coalesce(sum(value), 0))::BIGINT
    FROM (SELECT *, unnest(['game', 'streamer']) AS subject FROM platform_totals)
    LEFT JOIN leading_slices USING (subject, period)
    WHERE period <> 'latest'
    GROUP BY subject, period, hours_watched
),

games_on_air AS (
    SELECT
        stream_id,
        timestamp,
        min(game_id) AS game,
        max(viewer_count) AS viewers,
        lag(game) OVER along_stream AS previous_game,
        lag(viewers) OVER along_stream AS previous_viewers
    FROM clean
    WHERE stream_id IS NOT NULL AND game_id <> ''
    GROUP BY stream_id, timestamp
    WINDOW along_stream AS (PARTITION BY stream_id ORDER BY timestamp)
),

good_runs AS (
    SELECT
        run_id,
        make_timestamp(epoch_us(run_at)) AS run_at,
        row_number() OVER (ORDER BY run_at, run_id) AS run_no
    FROM refresh_runs
    WHERE succeeded
)
