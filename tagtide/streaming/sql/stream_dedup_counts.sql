WITH earliest AS (
    SELECT text FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1
)
SELECT CASE WHEN token LIKE '#%' THEN 'hashtag' ELSE 'mention' END AS kind, token,
       count(*) AS frequency
FROM (SELECT unnest(string_split(text, ' ')) AS token FROM earliest)
WHERE left(token, 1) IN ('#', '@') AND length(token) >= 3
GROUP BY ALL
