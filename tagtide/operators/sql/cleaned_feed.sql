-- The cleaned, uncut texts of the feed messages in the default full-text subscription.
SELECT message_id, screen_name,
       replace(regexp_replace(uncut, '[^[:ascii:]]', '', 'g'), chr(10), ' ') AS clean_text
FROM {{parsed_feed}}
WHERE has_author AND lang = 'en'
  AND regexp_matches(lower(uncut), '(^|[^\pL\pN_])penguin($|[^\pL\pN_])')
