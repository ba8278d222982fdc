WITH aged AS (
    SELECT kind, token, (SELECT epoch_us(max(ts)) FROM posts) - epoch_us(ts) AS age
    FROM {{post_tokens}}
    WHERE ts IS NOT NULL
), scores AS (
    SELECT kind, token, sum(pow(0.5, age / 21600e6)) AS score, count(*) AS frequency
    FROM aged
    GROUP BY ALL
)
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY round(score, 6) DESC, token DESC) AS rank,
       token, score, frequency
FROM scores
QUALIFY rank <= 10
