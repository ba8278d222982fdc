-- Feed messages with their JSON object, if any, and the text that each reader takes from it.
WITH parsed AS (
    SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT'
                   THEN try_cast(payload AS JSON) END AS doc
    FROM feed_messages
), chosen AS (
    SELECT *,
           CASE WHEN json_exists(doc, '$.extended_tweet')
                THEN json_extract(doc, '$.extended_tweet.full_text')
                WHEN NOT json_exists(doc, '$.retweeted_status')
                THEN json_extract(doc, '$.text')
                WHEN json_exists(doc, '$.retweeted_status.extended_tweet')
                THEN json_extract(doc, '$.retweeted_status.extended_tweet.full_text')
                ELSE json_extract(doc, '$.retweeted_status.text') END AS choice
    FROM parsed
)
SELECT message_id, received_at, payload, doc,
       json_exists(doc, '$.user.screen_name') AS has_author,
       CASE WHEN json_type(doc, '$.user.screen_name') = 'VARCHAR'
            THEN doc ->> '$.user.screen_name' END AS screen_name,
       CASE WHEN json_type(doc, '$.post_id') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.post_id' AS BIGINT) END AS post_id,
       CASE WHEN json_type(doc, '$.lang') = 'VARCHAR' THEN doc ->> '$.lang' END AS lang,
       CASE WHEN json_type(doc, '$.text') = 'VARCHAR' THEN doc ->> '$.text' END AS text,
       CASE WHEN json_type(choice) = 'VARCHAR' THEN choice ->> '$' END AS uncut
FROM chosen
