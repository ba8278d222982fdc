WITH totals AS (
    SELECT token, coalesce(frequency, 0) AS saved, count(*) AS streamed
    FROM {{envelope_tokens}} LEFT JOIN saved_totals USING (token)
    GROUP BY ALL
)
SELECT token, threshold
FROM totals
JOIN (SELECT (10 ** unnest(range(1, 19)))::BIGINT AS threshold)
  ON threshold > saved AND threshold <= saved + streamed
