WITH hourly AS (
    SELECT date_trunc('hour', ts) AS hour_start, post_id, text FROM posts WHERE ts IS NOT NULL
), hours AS (
    SELECT hour_start, count(DISTINCT post_id) AS all_posts FROM hourly GROUP BY ALL
), axis AS (
    SELECT *, unnest((SELECT list(DISTINCT keyword) FROM {{tracked_keywords}})) AS keyword
    FROM hours
), matching AS (
    SELECT keyword, hour_start, count(DISTINCT post_id) AS found
    FROM hourly JOIN {{keyword_texts}} USING (text)
    GROUP BY ALL
)
SELECT keyword, hour_start, coalesce(found, 0) AS post_count, post_count / all_posts AS post_share
FROM axis LEFT JOIN matching USING (keyword, hour_start)
