WITH found AS (
    SELECT token, retweeted_id, count(retweeted_id) OVER (PARTITION BY token, retweeted_id) AS uses
    FROM {{post_hashtags}}
)
SELECT token, count(*) - count(retweeted_id) AS own_frequency,
       count(retweeted_id) AS repost_frequency, count(DISTINCT retweeted_id) AS sources,
       first(retweeted_id ORDER BY uses DESC, retweeted_id) AS top_source_id,
       max(uses) AS top_source_frequency
FROM found
GROUP BY token
