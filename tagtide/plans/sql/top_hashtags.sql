SELECT row_number() OVER (ORDER BY count(*) DESC, token DESC) AS rank, token, count(*) AS frequency
FROM {{subscribed_tokens}}
WHERE kind = 'hashtag'
GROUP BY token
QUALIFY rank <= 10
