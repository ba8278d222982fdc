WITH tracked AS (
    SELECT date_trunc('hour', received_at) AS hour_start, text,
           CASE WHEN json_type(doc, '$.limit.track') LIKE '%BIGINT'
                THEN try_cast(doc ->> '$.limit.track' AS BIGINT) END AS track
    FROM {{parsed_feed}}
), hours AS (
    SELECT hour_start, count(*) FILTER (track >= 0) AS notices, count(text) AS delivered,
           coalesce(sum(track) FILTER (track >= 0), 0)::BIGINT AS withheld
    FROM tracked
    WHERE track >= 0 OR text IS NOT NULL
    GROUP BY hour_start
)
SELECT *, withheld / nullif(withheld + delivered, 0) AS withheld_share,
       sum(withheld) OVER so_far / nullif(sum(withheld + delivered) OVER so_far, 0) AS share_to_date
FROM hours
WINDOW so_far AS (ORDER BY hour_start)
