-- Each row of posts with each subscription that it matches.
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM posts
), reasons AS (
    SELECT row_no, subscription_id, true AS by_keyword
    FROM numbered JOIN {{keyword_texts}} USING (text) JOIN {{tracked_keywords}} USING (keyword)
    UNION ALL
    SELECT row_no, subscription_id, false
    FROM numbered JOIN subscriptions ON lon BETWEEN west AND east AND lat BETWEEN south AND north
    WHERE NOT (isnan(east) OR isnan(north))
)
SELECT subscription_id, post_id, received_at, by_keyword, text
FROM (SELECT row_no, subscription_id, bool_or(by_keyword) AS by_keyword FROM reasons GROUP BY ALL)
JOIN numbered USING (row_no)
JOIN subscriptions USING (subscription_id)
WHERE coalesce(len(languages), 0) = 0 OR list_contains(languages, lang)
