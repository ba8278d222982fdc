WITH spaced AS (
    SELECT token, ts, ts > lag(ts) OVER (PARTITION BY token ORDER BY ts) + INTERVAL 30 MINUTES AS opens
    FROM {{post_hashtags}}
    WHERE ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY token ORDER BY ts) AS session_no FROM spaced
)
SELECT token, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS frequency
FROM numbered
GROUP BY token, session_no
