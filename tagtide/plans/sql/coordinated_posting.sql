WITH firsts AS (
    SELECT * FROM campaign_posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1
), kept AS (
    SELECT post_id, ts, user_id,
           list_filter(string_split(text, ' '),
                       lambda p: p <> '' AND NOT regexp_matches(p, '^https?://')) AS wording
    FROM firsts
    WHERE retweeted_id IS NULL AND ts IS NOT NULL AND user_id IS NOT NULL AND text IS NOT NULL
), crowded AS (
    SELECT a.wording, a.ts AS start
    FROM kept a JOIN kept b
      ON a.wording = b.wording AND b.ts BETWEEN a.ts AND a.ts + INTERVAL 10 MINUTE
    GROUP BY a.wording, a.ts
    HAVING count(DISTINCT b.user_id) >= 5
), pushed AS (
    SELECT DISTINCT post_id, ts, user_id, wording
    FROM kept JOIN crowded USING (wording)
    WHERE ts BETWEEN start AND start + INTERVAL 10 MINUTE
), tags AS (
    SELECT DISTINCT post_id, unnest(wording) AS token FROM kept
)
SELECT token, count(*) AS post_count, count(ts) AS coordinated_posts,
       count(DISTINCT user_id) AS accounts, count(DISTINCT wording) AS wordings,
       min(ts) AS first_seen, max(ts) AS last_seen, count(ts) / count(*) AS coordinated_share
FROM tags LEFT JOIN pushed USING (post_id)
WHERE token LIKE '#%' AND length(token) >= 3
GROUP BY token
HAVING coordinated_posts > 0
