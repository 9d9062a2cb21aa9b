SELECT
    poll_date,
    language,
    row_number() OVER (
        PARTITION BY poll_date, language ORDER BY hours_watched DESC, user_id
    )::INTEGER AS position,
    user_id,
    hours_watched
FROM (
    SELECT
        timestamp::DATE AS poll_date,
        language,
        user_id,
        round(sum(coalesce(viewer_count, 0)) * 0.25)::BIGINT AS hours_watched
    FROM clean
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 20
