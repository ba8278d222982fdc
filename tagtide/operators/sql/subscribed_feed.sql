-- The feed messages that belong to the dashboard's default subscription.
SELECT *
FROM {{parsed_feed}}
WHERE lang = 'en' AND regexp_matches(lower(text), '(^|[^\pL\pN_])vaccine($|[^\pL\pN_])')
