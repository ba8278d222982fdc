WITH feed AS {{parsed_feed}},
verdicts AS (
    SELECT message_id, 'plain' AS reader,
           CASE WHEN doc IS NULL THEN 'malformed' WHEN text IS NULL THEN 'no_text' END AS reason,
           payload
    FROM feed
    UNION ALL
    SELECT message_id, 'full',
           CASE WHEN doc IS NULL THEN 'malformed'
                WHEN NOT has_author THEN 'no_author'
                WHEN uncut IS NULL THEN 'no_text' END,
           payload
    FROM feed
)
SELECT * FROM verdicts WHERE reason IS NOT NULL
