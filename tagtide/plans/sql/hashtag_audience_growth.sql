WITH uses AS (
    SELECT DISTINCT token, user_id, ts::DATE AS day
    FROM {{post_hashtags}}
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), firsts AS (
    SELECT token, user_id, min(day) AS first_day FROM uses GROUP BY ALL
)
SELECT u.token, u.day, count(*) AS authors,
       count(*) FILTER (u.day = first_day) AS new_authors,
       count(eve.day) AS retained_authors
FROM uses u
JOIN firsts f ON f.token = u.token AND f.user_id = u.user_id
LEFT JOIN uses eve ON eve.token = u.token AND eve.user_id = u.user_id AND eve.day = u.day - 1
GROUP BY u.token, u.day
