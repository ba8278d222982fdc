-- Every hashtag and mention occurrence, with all columns of its post.
SELECT *, CASE WHEN token LIKE '#%' THEN 'hashtag' ELSE 'mention' END AS kind
FROM (SELECT *, unnest(string_split(text, ' ')) AS token FROM posts)
WHERE left(token, 1) IN ('#', '@') AND length(token) >= 3
