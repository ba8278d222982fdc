SELECT row_number() OVER (ORDER BY count(*) DESC, token DESC) AS rank, token, count(*) AS frequency
FROM (SELECT unnest(string_split(clean_text, ' ')) AS token FROM {{cleaned_feed}})
WHERE token LIKE '#%'
GROUP BY token
QUALIFY rank <= 10
