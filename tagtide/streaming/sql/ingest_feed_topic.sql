WITH feed AS {{parsed_feed}}
SELECT topic, message_id, text
FROM feed
JOIN (VALUES ('hashtag', '#'), ('mention', '@')) routes(topic, mark) ON contains(text, mark)
UNION ALL
SELECT 'clean_text', message_id,
       replace(regexp_replace(uncut, '[^[:ascii:]]', '', 'g'), chr(10), ' ')
FROM feed
WHERE has_author AND uncut IS NOT NULL
