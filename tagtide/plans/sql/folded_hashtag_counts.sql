WITH found AS (
    SELECT unnest(
        regexp_extract_all(nfc_normalize(text), '(?:^|[^\pL\pM\pN_])(#[\pL\pM\pN_]{2,})', 1)
    ) AS spelling
    FROM posts
)
SELECT lower(spelling) AS hashtag, sum(uses)::BIGINT AS frequency, count(*) AS spellings,
       first(spelling ORDER BY uses DESC, spelling DESC) AS top_spelling
FROM (SELECT spelling, count(*) AS uses FROM found GROUP BY spelling)
GROUP BY hashtag
