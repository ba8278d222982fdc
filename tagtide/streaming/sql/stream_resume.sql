WITH parsed AS (
    SELECT try_cast(try(decode(record_value)) AS JSON) AS doc,
           2 * epoch_us(sent_at) < min(epoch_us(sent_at)) OVER () + max(epoch_us(sent_at)) OVER ()
               AS before_stop
    FROM text_records
), pieces AS (
    SELECT before_stop, unnest(string_split(doc ->> '$', ' ')) AS token
    FROM parsed
    WHERE json_type(doc) = 'VARCHAR'
)
SELECT token, count(*) FILTER (before_stop) AS frequency_at_stop, count(*) AS frequency
FROM pieces
WHERE token LIKE '#%'
GROUP BY token
