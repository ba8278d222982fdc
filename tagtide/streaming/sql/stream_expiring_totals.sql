WITH spaced AS (
    SELECT kind, token, received_at,
           received_at > lag(received_at) OVER (PARTITION BY token ORDER BY received_at)
                         + INTERVAL 24 HOURS AS opens
    FROM {{post_tokens}}
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY token ORDER BY received_at) AS run_no
    FROM spaced
)
SELECT kind, token, min(received_at) AS counted_since, max(received_at) AS last_seen,
       count(*) AS frequency
FROM numbered
GROUP BY kind, token, run_no
HAVING last_seen + INTERVAL 24 HOURS >= (SELECT max(received_at) FROM posts)
