SELECT token, coalesce(plain, 0) AS plain_frequency, coalesce(uncut, 0) AS full_frequency
FROM (SELECT token, count(*) AS plain FROM {{post_hashtags}} GROUP BY token)
FULL JOIN (SELECT token, count(*) AS uncut FROM {{full_text_hashtags}} GROUP BY token) USING (token)
WHERE plain IS DISTINCT FROM uncut
