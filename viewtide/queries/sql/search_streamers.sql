SELECT term, position, user_name
FROM (SELECT DISTINCT coalesce(term, '') AS term FROM dashboard_requests WHERE kind = 'search')
JOIN streamer_boards ON term = '' OR starts_with(lower(user_name), lower(term))
WHERE period = 'week' AND position <= 1000
