SELECT row_number() OVER (ORDER BY count(*) DESC, token DESC) AS rank,
       token AS record_key, count(*)::VARCHAR AS record_value
FROM (SELECT unnest(string_split(try(decode(record_value)), ' ')) AS token FROM text_records)
WHERE token LIKE '#%'
GROUP BY token
QUALIFY rank <= 10
