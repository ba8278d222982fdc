SELECT message_id, post_id,
       CASE WHEN regexp_full_match(doc ->> '$.ts', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(doc ->> '$.ts', '%Y-%m-%dT%H:%M:%SZ')::TIMESTAMPTZ END AS ts,
       screen_name, lang,
       CASE WHEN json_type(doc, '$.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(doc ->> '$.lon' AS DOUBLE) END AS lon,
       CASE WHEN json_type(doc, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(doc ->> '$.lat' AS DOUBLE) END AS lat,
       text,
       CASE WHEN json_type(doc, '$.extended_tweet.full_text') = 'VARCHAR'
            THEN doc ->> '$.extended_tweet.full_text' END AS full_text,
       CASE WHEN json_type(doc, '$.retweeted_status.text') = 'VARCHAR'
            THEN doc ->> '$.retweeted_status.text' END AS repost_text,
       CASE WHEN json_type(doc, '$.retweeted_status.extended_tweet.full_text') = 'VARCHAR'
            THEN doc ->> '$.retweeted_status.extended_tweet.full_text' END AS repost_full_text,
       json_exists(doc, '$.extended_tweet') AS has_extended,
       json_exists(doc, '$.retweeted_status') AS has_repost
FROM {{parsed_feed}}
WHERE doc IS NOT NULL
