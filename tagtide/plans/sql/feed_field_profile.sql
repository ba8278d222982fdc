WITH RECURSIVE objects AS (
    SELECT received_at::DATE AS day, doc FROM {{parsed_feed}} WHERE doc IS NOT NULL
), fields(day, path, value) AS (
    SELECT day, '', doc FROM objects
    UNION ALL
    SELECT day, path || '/' || replace(replace(unnest(json_keys(value)), '~', '~0'), '/', '~1'),
           unnest(json_extract(value, '$.*'))
    FROM fields
    WHERE json_type(value) = 'OBJECT'
), counted AS (
    SELECT day, path,
           CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN json_type(value) = 'VARCHAR' THEN 'string'
                ELSE lower(json_type(value)) END AS json_type,
           count(*) AS messages
    FROM fields
    WHERE path <> ''
    GROUP BY ALL
)
SELECT day, path, json_type, messages, messages / day_total AS message_share,
       min(day) OVER (PARTITION BY path, json_type) AS first_day
FROM counted JOIN (SELECT day, count(*) AS day_total FROM objects GROUP BY day) USING (day)
