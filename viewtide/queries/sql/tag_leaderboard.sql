SELECT
    tag,
    round(sum(coalesce(viewer_count, 0)) * 0.25)::BIGINT AS hours_watched,
    count(DISTINCT user_id) AS streamers,
    dense_rank() OVER (ORDER BY hours_watched DESC)::INTEGER AS rank_by_hours_watched
FROM (SELECT *, unnest(list_distinct([lower(trim(raw, ' ')) FOR raw IN tags])) AS tag FROM clean)
WHERE tag <> ''
GROUP BY tag
