WITH counts AS (
    SELECT ['day_lang', 'day', 'lang', 'all'][grouping(day, lang) + 1] AS scope,
           day, lang, kind, token, count(*) AS frequency
    FROM (SELECT ts::DATE AS day, coalesce(lang, 'und') AS lang, kind, token FROM {{post_tokens}})
    WHERE day IS NOT NULL
    GROUP BY CUBE (day, lang), kind, token
)
SELECT scope, day, lang, kind,
       row_number() OVER (
           PARTITION BY scope, day, lang, kind ORDER BY frequency DESC, token DESC
       ) AS rank,
       token, frequency
FROM counts
QUALIFY rank <= 10
