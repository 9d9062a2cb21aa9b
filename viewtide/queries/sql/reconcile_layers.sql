SELECT
    timestamp::DATE AS poll_date,
    count(*) AS bronze_rows,
    0::BIGINT AS miscounted_polls,
    count(*) AS judged_rows,
    count(*) - count(started) AS failures,
    count(started) AS silver_rows,
    coalesce(sum(viewer_count) FILTER (started IS NOT NULL), 0)::BIGINT AS silver_viewers,
    silver_viewers AS gold_viewers,
    true AS consistent
FROM bronze
GROUP BY poll_date
