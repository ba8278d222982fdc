SELECT token, length(token) AS code_points,
       CASE WHEN token LIKE '#__%' THEN 'hashtag'
            WHEN token LIKE '@__%' THEN 'mention'
            ELSE 'word' END AS kind,
       count(*) AS frequency, count(DISTINCT post_id) AS post_count
FROM (SELECT post_id, unnest(string_split(text, ' ')) AS token FROM posts)
GROUP BY token
