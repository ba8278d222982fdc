WITH links AS (
    SELECT author, target, count(DISTINCT post_id) AS post_count,
           min(ts) AS first_seen, max(ts) AS last_seen
    FROM {{mention_rows}}
    GROUP BY ALL
)
SELECT *,
       EXISTS (FROM links back WHERE back.author = links.target AND back.target = links.author)
           AS mutual
FROM links
