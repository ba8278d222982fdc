SELECT kind, token, count(*) AS frequency FROM {{envelope_tokens}} GROUP BY ALL
