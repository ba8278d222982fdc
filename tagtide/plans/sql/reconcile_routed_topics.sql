WITH parsed AS (
    SELECT topic, sent_at, try_cast(try(decode(record_value)) AS JSON) AS doc
    FROM envelope_records
    WHERE topic IN ('hashtag', 'mention')
)
SELECT doc ->> '$.text' AS text,
       count(*) FILTER (topic = 'hashtag') AS hashtag_records,
       count(*) FILTER (topic = 'mention') AS mention_records,
       min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM parsed
WHERE json_type(doc, '$.text') = 'VARCHAR' AND contains(text, '#') AND contains(text, '@')
GROUP BY text
HAVING hashtag_records <> mention_records
