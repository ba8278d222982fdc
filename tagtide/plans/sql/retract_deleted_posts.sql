WITH notices AS (
    SELECT DISTINCT try_cast(doc ->> '$.delete.post_id' AS BIGINT) AS deleted_id
    FROM {{parsed_feed}}
    WHERE json_type(doc, '$.delete.post_id') LIKE '%BIGINT'
)
SELECT kind, token, count(deleted_id) AS retracted, count(*) - count(deleted_id) AS frequency
FROM {{post_tokens}} LEFT JOIN notices ON post_id = deleted_id
GROUP BY kind, token
HAVING retracted > 0
