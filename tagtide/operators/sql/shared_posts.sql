-- Pairs of hashtags that share at least two posts, with the posts of each.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY token) AS posts
    FROM (SELECT DISTINCT post_id, token FROM {{post_hashtags}})
)
SELECT a.token AS token_a, b.token AS token_b, count(*) AS together,
       a.posts AS posts_a, b.posts AS posts_b
FROM members a JOIN members b ON a.post_id = b.post_id AND a.token < b.token
GROUP BY ALL
HAVING count(*) >= 2
