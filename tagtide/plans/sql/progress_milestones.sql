SELECT topic,
       row_number() OVER (PARTITION BY topic ORDER BY received_at, message_id) AS milestone,
       message_id, received_at
FROM {{parsed_feed}}
JOIN (VALUES ('hashtag', '#'), ('mention', '@')) routes(topic, mark) ON contains(text, mark)
QUALIFY milestone % 100 = 0
