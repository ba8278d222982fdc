WITH RECURSIVE tagged AS MATERIALIZED (
    SELECT DISTINCT post_id, token FROM {{post_hashtags}} WHERE retweeted_id IS NULL
), subsets(post_id, tokens, greatest_token, set_size) AS (
    SELECT post_id, token, token, 1::BIGINT FROM tagged
    UNION ALL
    SELECT post_id, tokens || ' ' || token, token, set_size + 1
    FROM subsets JOIN tagged USING (post_id)
    WHERE token > greatest_token AND set_size < 4
)
SELECT tokens, set_size, count(*) AS support
FROM subsets
WHERE set_size > 1
GROUP BY ALL
HAVING support >= 3
   AND support * 10000 >= (SELECT count(DISTINCT post_id) FROM posts WHERE retweeted_id IS NULL)
