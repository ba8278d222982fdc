WITH candidates AS (
    SELECT post_id, received_at, lang, text, NULL AS message_id FROM posts
    UNION ALL
    SELECT post_id, received_at, lang, text, message_id
    FROM {{parsed_feed}}
    WHERE post_id IS NOT NULL AND text IS NOT NULL
)
SELECT post_id, received_at, lang, text,
       CASE WHEN message_id IS NULL THEN 'kept'
            WHEN bool_or(message_id IS NULL) OVER post THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM candidates
WINDOW post AS (PARTITION BY post_id)
QUALIFY row_number() OVER (post ORDER BY received_at DESC, message_id DESC NULLS LAST) = 1
