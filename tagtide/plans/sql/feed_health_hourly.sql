WITH feed AS (
    SELECT *, row_number() OVER (PARTITION BY payload ORDER BY received_at, message_id) AS copy_no
    FROM {{parsed_feed}}
)
SELECT date_trunc('hour', received_at) AS hour_start,
       count(*) AS messages,
       count(*) - count(doc) AS malformed,
       count(doc) - count(text) AS no_text,
       count(text) AS accepted,
       count(text) FILTER (text LIKE '%#%') AS to_hashtag,
       count(text) FILTER (text LIKE '%@%') AS to_mention,
       count(text) FILTER (text NOT LIKE '%#%' AND text NOT LIKE '%@%') AS to_neither,
       count(text) FILTER (copy_no > 1) AS repeats
FROM feed
GROUP BY hour_start
