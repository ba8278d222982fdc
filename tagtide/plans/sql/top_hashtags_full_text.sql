SELECT row_number() OVER (ORDER BY count(*) DESC, token DESC) AS rank, token, count(*) AS frequency
FROM {{full_text_hashtags}}
WHERE lang = 'en' AND regexp_matches(lower(uncut), '(^|[^\pL\pN_])penguin($|[^\pL\pN_])')
GROUP BY token
QUALIFY rank <= 10
