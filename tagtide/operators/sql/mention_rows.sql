-- Each mention of another account, from author to target.
WITH pieces AS (
    SELECT post_id, ts, lower(screen_name) AS author, unnest(string_split(text, ' ')) AS piece
    FROM posts
)
SELECT post_id, ts, author, lower(regexp_extract(piece, '^@([A-Za-z0-9_]+)', 1)) AS target
FROM pieces
WHERE target <> '' AND target <> author
