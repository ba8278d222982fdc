WITH pieces AS (
    SELECT post_id, ts::DATE AS day,
           generate_subscripts(string_split(text, ' '), 1) - 1 AS piece_no,
           unnest(string_split(text, ' ')) AS token
    FROM posts
)
SELECT post_id, day, piece_no,
       CASE WHEN token LIKE '#%' THEN 'hashtag' ELSE 'mention' END AS kind, token
FROM pieces
WHERE left(token, 1) IN ('#', '@') AND length(token) >= 3
