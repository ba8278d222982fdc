WITH feed AS {{parsed_feed}}, versions AS (
    SELECT post_id, received_at, NULL AS message_id, text FROM posts
    UNION ALL
    SELECT post_id, received_at, message_id, text
    FROM feed
    WHERE post_id IS NOT NULL AND text IS NOT NULL
), deleted AS (
    SELECT try_cast(doc ->> '$.delete.post_id' AS BIGINT) AS post_id
    FROM feed
    WHERE json_type(doc, '$.delete.post_id') LIKE '%BIGINT'
), counted AS (
    SELECT text FROM versions ANTI JOIN deleted USING (post_id)
    QUALIFY row_number() OVER (
        PARTITION BY post_id ORDER BY received_at DESC, message_id DESC NULLS LAST) = 1
), totals AS (
    SELECT CASE WHEN token LIKE '#%' THEN 'hashtag' ELSE 'mention' END AS kind, token,
           count(*) AS frequency
    FROM (SELECT unnest(string_split(text, ' ')) AS token FROM counted)
    WHERE left(token, 1) IN ('#', '@') AND length(token) >= 3
    GROUP BY token
)
SELECT *, CASE WHEN row_number() OVER board <= 10 THEN row_number() OVER board END AS rank
FROM totals
WINDOW board AS (PARTITION BY kind ORDER BY frequency DESC, token DESC)
