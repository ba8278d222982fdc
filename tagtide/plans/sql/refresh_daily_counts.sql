SELECT ts::DATE AS day, kind, token, count(*) AS frequency, max(received_at)::DATE AS last_load
FROM {{post_tokens}}
WHERE ts IS NOT NULL
GROUP BY ALL
