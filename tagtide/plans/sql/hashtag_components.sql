WITH RECURSIVE tagged AS (
    SELECT DISTINCT post_id, token FROM {{post_hashtags}}
), links AS MATERIALIZED (
    SELECT unnest([token_a, token_b]) AS token, unnest([token_b, token_a]) AS other
    FROM {{shared_posts}}
    WHERE 20 * together >= posts_a + posts_b - together
), reachable(token, origin) AS (
    SELECT DISTINCT token, token FROM tagged
    UNION
    SELECT other, origin FROM reachable JOIN links USING (token) WHERE origin < other
), stories AS (
    SELECT token, min(origin) AS story FROM reachable GROUP BY token
), sizes AS (
    SELECT story, count(DISTINCT token) AS members, count(DISTINCT post_id) AS story_posts
    FROM stories JOIN tagged USING (token)
    GROUP BY story
)
SELECT token, story, members, story_posts FROM stories JOIN sizes USING (story)
