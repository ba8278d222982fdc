SELECT *, together * (SELECT count(DISTINCT post_id) FROM posts) / (posts_a * posts_b) AS lift
FROM {{shared_posts}}
