WITH decoded AS (
    SELECT topic, partition_no, try(decode(record_key)) AS token, offset_no,
           try_cast(regexp_extract(try(decode(record_value)), '^[0-9]{1,18}$') AS BIGINT) AS frequency
    FROM keyed_records
), latest AS (
    SELECT *
    FROM decoded
    WHERE token IS NOT NULL AND frequency IS NOT NULL
    QUALIFY offset_no = max(offset_no) OVER (PARTITION BY topic, partition_no, token)
)
SELECT *,
       row_number() OVER (PARTITION BY topic, partition_no ORDER BY frequency DESC, token DESC) <= 10
           AS on_board
FROM latest
