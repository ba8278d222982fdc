SELECT original.post_id, count(DISTINCT repost.post_id) AS reposts,
       count(DISTINCT repost.user_id) AS reposters, min(repost.ts) AS first_repost_at
FROM posts original
JOIN posts repost
  ON repost.retweeted_id = original.post_id
 AND repost.ts BETWEEN original.ts AND original.ts + INTERVAL 60 MINUTES
WHERE original.retweeted_id IS NULL
GROUP BY original.post_id
