WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY token) AS authors
    FROM (SELECT DISTINCT token, user_id FROM {{post_hashtags}} WHERE user_id IS NOT NULL)
    QUALIFY authors >= 5
)
SELECT a.token AS token_a, b.token AS token_b, count(*) AS shared_authors,
       count(*) / (a.authors + b.authors - count(*)) AS similarity
FROM audiences a
JOIN audiences b ON a.user_id = b.user_id AND a.token < b.token
GROUP BY a.token, b.token, a.authors, b.authors
HAVING 10 * count(*) >= 3 * (a.authors + b.authors - count(*))
