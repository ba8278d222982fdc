-- Every token in an envelope on the topic of its own kind.
WITH parsed AS (
    SELECT *, try_cast(try(decode(record_value)) AS JSON) AS doc FROM envelope_records
), pieces AS (
    SELECT topic AS kind, partition_no, offset_no, sent_at,
           unnest(string_split(doc ->> '$.text', ' ')) AS token
    FROM parsed
    WHERE json_type(doc, '$.text') = 'VARCHAR'
)
SELECT *
FROM pieces
WHERE length(token) >= 3
  AND left(token, 1) = CASE kind WHEN 'hashtag' THEN '#' WHEN 'mention' THEN '@' END
