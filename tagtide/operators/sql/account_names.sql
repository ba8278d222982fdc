-- Every name that each account has posted under.
SELECT *, first(name) OVER (PARTITION BY user_id ORDER BY last_seen DESC, name DESC) AS current_name
FROM (
    SELECT user_id, lower(screen_name) AS name, min(ts) AS first_seen, max(ts) AS last_seen
    FROM posts
    WHERE user_id IS NOT NULL AND screen_name IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
