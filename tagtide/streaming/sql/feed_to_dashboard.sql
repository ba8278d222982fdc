WITH counts AS (
    SELECT CASE WHEN token LIKE '#%' THEN 'hashtag' ELSE 'mention' END AS kind, token,
           count(*) AS frequency
    FROM (SELECT unnest(string_split(text, ' ')) AS token FROM {{subscribed_feed}})
    WHERE left(token, 1) IN ('#', '@') AND length(token) >= 3
    GROUP BY ALL
)
SELECT kind,
       list(token ORDER BY frequency DESC, token DESC)[:10] AS labels,
       list(frequency ORDER BY frequency DESC)[:10] AS counts
FROM counts
GROUP BY kind
