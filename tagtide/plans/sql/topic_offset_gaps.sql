WITH records AS (
    SELECT 'envelope_records' AS log_name, * FROM envelope_records
    UNION ALL SELECT 'text_records', * FROM text_records
    UNION ALL SELECT 'snapshot_records', * FROM snapshot_records
    UNION ALL SELECT 'keyed_records', * FROM keyed_records
)
SELECT log_name, topic, partition_no,
       lag(offset_no) OVER log + 1 AS first_missing, offset_no - 1 AS last_missing,
       lag(sent_at) OVER log AS sent_before, sent_at AS sent_after
FROM records
WINDOW log AS (PARTITION BY log_name, topic, partition_no ORDER BY offset_no)
QUALIFY first_missing <= last_missing
