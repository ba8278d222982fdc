WITH span AS (
    SELECT date_trunc('hour', min(sent_at)) AS opens, max(sent_at) AS closes FROM envelope_records
), hours AS (
    SELECT unnest(generate_series(opens, closes, INTERVAL 1 HOUR)) + INTERVAL 1 HOUR AS as_of
    FROM span
)
SELECT as_of, kind,
       row_number() OVER (PARTITION BY as_of, kind ORDER BY count(*) DESC, token DESC) AS rank,
       token, count(*) AS frequency
FROM hours JOIN {{envelope_tokens}} ON sent_at < as_of
GROUP BY as_of, kind, token
QUALIFY rank <= 10
