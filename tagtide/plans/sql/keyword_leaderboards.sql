WITH found AS {{post_hashtags}},
overall AS (
    SELECT token, count(*) / sum(count(*)) OVER () AS share FROM found GROUP BY token
), counts AS (
    SELECT keyword, token, count(*) AS frequency,
           count(*) / sum(count(*)) OVER (PARTITION BY keyword) AS share
    FROM found JOIN {{keyword_texts}} USING (text)
    GROUP BY keyword, token
)
SELECT keyword,
       row_number() OVER (PARTITION BY keyword ORDER BY frequency DESC, token DESC) AS rank,
       token, frequency, counts.share / overall.share AS lift
FROM counts JOIN overall USING (token)
QUALIFY rank <= 10
