SELECT window_start, token,
       count(*) FILTER (received_at <= window_start + INTERVAL 70 MINUTES) AS on_time,
       count(*) FILTER (received_at > window_start + INTERVAL 70 MINUTES) AS late
FROM (SELECT date_trunc('hour', ts) AS window_start, * FROM {{post_hashtags}})
WHERE ts IS NOT NULL
GROUP BY window_start, token
