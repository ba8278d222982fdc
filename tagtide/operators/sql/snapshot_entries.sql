-- The entries of every valid snapshot, numbered in written order.
WITH parsed AS (
    SELECT *, try_cast(try(decode(record_value)) AS JSON) AS doc FROM snapshot_records
), entries AS (
    SELECT topic, partition_no, offset_no, sent_at,
           generate_subscripts(json_keys(doc), 1) AS entry_no,
           unnest(json_keys(doc)) AS token,
           unnest(json_extract(doc, '$.*')) AS written
    FROM parsed
    WHERE json_type(doc) = 'OBJECT'
)
SELECT topic, partition_no, offset_no, sent_at, entry_no,
       CASE WHEN token LIKE '@%' THEN 'mention' ELSE 'hashtag' END AS kind,
       token, try_cast(written AS BIGINT) AS frequency
FROM entries
QUALIFY bool_and(coalesce(json_type(written) LIKE '%BIGINT', false))
        OVER (PARTITION BY topic, partition_no, offset_no)
