WITH found AS (
    SELECT token, ts, post_id, date_trunc('hour', ts) AS hour_start,
           count(*) OVER (PARTITION BY token, date_trunc('hour', ts)) AS in_hour,
           cume_dist() OVER (PARTITION BY token ORDER BY ts) AS share_so_far
    FROM {{post_hashtags}}
    WHERE ts IS NOT NULL
)
SELECT token, count(*) AS frequency, min(ts) AS first_seen, max(ts) AS last_seen,
       first(post_id ORDER BY ts, post_id) AS first_post_id,
       min(ts) FILTER (share_so_far >= 0.5) AS half_at,
       count(DISTINCT hour_start) AS active_hours,
       first(hour_start ORDER BY in_hour DESC, hour_start) AS peak_hour,
       max(in_hour) AS peak_frequency
FROM found
GROUP BY token
