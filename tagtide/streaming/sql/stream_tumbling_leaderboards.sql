SELECT window_start, kind,
       row_number() OVER (PARTITION BY window_start, kind ORDER BY count(*) DESC, token DESC) AS rank,
       token, count(*) AS frequency
FROM (SELECT date_trunc('hour', ts) AS window_start, kind, token FROM {{post_tokens}})
WHERE window_start IS NOT NULL
GROUP BY window_start, kind, token
QUALIFY rank <= 10
