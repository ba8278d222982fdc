WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY token) AS posts
    FROM (SELECT DISTINCT post_id, kind, token FROM {{post_tokens}})
)
SELECT h.token AS hashtag,
       row_number() OVER (PARTITION BY h.token ORDER BY count(*) DESC, m.token DESC) AS rank,
       m.token AS mention, count(*) AS together, h.posts AS hashtag_posts
FROM members h JOIN members m USING (post_id)
WHERE h.kind = 'hashtag' AND m.kind = 'mention'
GROUP BY h.token, m.token, h.posts
QUALIFY rank <= 10
