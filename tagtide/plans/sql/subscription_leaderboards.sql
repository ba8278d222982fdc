WITH counts AS (
    SELECT subscription_id, CASE WHEN token LIKE '#%' THEN 'hashtag' ELSE 'mention' END AS kind,
           token, count(*) AS frequency
    FROM (SELECT *, unnest(string_split(text, ' ')) AS token FROM {{subscription_matches}})
    WHERE left(token, 1) IN ('#', '@') AND length(token) >= 3
    GROUP BY ALL
)
SELECT subscription_id, kind,
       row_number() OVER (
           PARTITION BY subscription_id, kind ORDER BY frequency DESC, token DESC
       ) AS rank,
       token, frequency
FROM counts
QUALIFY rank <= 10
