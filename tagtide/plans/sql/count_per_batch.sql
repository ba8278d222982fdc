WITH counts AS (
    SELECT time_bucket(INTERVAL 10 SECONDS, sent_at) AS batch_start, kind, token,
           count(*) AS frequency
    FROM {{envelope_tokens}}
    GROUP BY ALL
)
SELECT *,
       (sum(frequency) OVER (PARTITION BY kind, token ORDER BY batch_start))::BIGINT AS running_total
FROM counts
