SELECT token, coalesce(saved_totals.frequency, 0) + coalesce(added, 0) AS frequency,
       CASE WHEN added IS NULL THEN 'kept'
            WHEN saved_totals.frequency IS NULL THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM saved_totals
FULL JOIN (SELECT token, count(*) AS added FROM {{envelope_tokens}} GROUP BY token) USING (token)
