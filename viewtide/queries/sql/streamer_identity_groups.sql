WITH RECURSIVE
logins AS (SELECT DISTINCT user_id, user_login FROM clean WHERE user_id IS NOT NULL),
links AS (
    SELECT one.user_id AS source, other.user_id AS target
    FROM logins AS one
    JOIN logins AS other USING (user_login)
    WHERE user_login <> ''
),
reachable AS (
    SELECT user_id, user_id AS reached FROM logins
    UNION
    SELECT user_id, target FROM reachable JOIN links ON source = reached
)
SELECT user_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size
FROM reachable
GROUP BY user_id
