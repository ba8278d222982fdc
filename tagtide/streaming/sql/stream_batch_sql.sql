SELECT kind, frequency, count(*) AS token_count
FROM (SELECT kind, token, count(*) AS frequency FROM {{post_tokens}} GROUP BY ALL)
GROUP BY ALL
