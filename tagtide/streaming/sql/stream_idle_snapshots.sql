WITH boards AS (
    SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, token DESC) AS rank,
           token, count(*) AS frequency
    FROM {{envelope_tokens}}
    GROUP BY kind, token
    QUALIFY rank <= 10
)
SELECT * FROM range(1, 3) runs(run_no), range(1, 3) ticks(tick_no), boards
