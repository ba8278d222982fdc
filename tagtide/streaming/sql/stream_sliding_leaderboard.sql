WITH windowed AS (
    SELECT time_bucket(INTERVAL 10 MINUTES, ts) - to_minutes(unnest(range(0, 60, 10))) AS window_start,
           token
    FROM {{subscribed_tokens}}
    WHERE kind = 'hashtag' AND ts IS NOT NULL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, token DESC) AS rank,
       token, count(*) AS frequency
FROM windowed
GROUP BY window_start, token
QUALIFY rank <= 10
