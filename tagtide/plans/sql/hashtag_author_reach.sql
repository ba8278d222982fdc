WITH per_author AS (
    SELECT token, user_id, count(*) AS uses
    FROM {{post_hashtags}}
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
SELECT token, sum(uses)::BIGINT AS frequency, count(*) AS authors,
       first(user_id ORDER BY uses DESC, user_id) AS top_user_id,
       max(uses) / sum(uses) AS top_share
FROM per_author
GROUP BY token
