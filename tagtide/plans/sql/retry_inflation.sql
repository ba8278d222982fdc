WITH flagged AS (
    SELECT topic AS kind, partition_no, offset_no,
           record_value = lag(record_value) OVER log
           AND abs(epoch_us(sent_at) - epoch_us(lag(sent_at) OVER log)) <= 1000000 AS is_retry
    FROM envelope_records
    WINDOW log AS (PARTITION BY topic, partition_no ORDER BY offset_no)
)
SELECT kind, token, count(*) AS frequency, count(*) FILTER (is_retry) AS retried
FROM {{envelope_tokens}}
JOIN flagged USING (kind, partition_no, offset_no)
GROUP BY kind, token
HAVING retried > 0
