-- The occurrences in posts that belong to the dashboard's default subscription.
SELECT *
FROM {{post_tokens}}
WHERE lang = 'en' AND regexp_matches(lower(text), '(^|[^\pL\pN_])vaccine($|[^\pL\pN_])')
