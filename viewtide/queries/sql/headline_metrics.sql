SELECT
    unnest(['Current Viewers', 'Current Channels', 'Current Games']) AS title,
    format('{:,}', unnest([total_viewers, total_streams, unique_games])) AS content
FROM platform_totals
WHERE period = 'latest'
