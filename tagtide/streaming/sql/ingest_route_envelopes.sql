SELECT topic, text
FROM {{subscribed_feed}}
JOIN (VALUES ('hashtag', '#'), ('mention', '@')) routes(topic, mark) ON contains(text, mark)
