WITH counts AS (
    SELECT floor(lon)::BIGINT AS cell_west, floor(lat)::BIGINT AS cell_south, token,
           count(*) AS frequency
    FROM {{post_hashtags}}
    WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
    GROUP BY ALL
)
SELECT cell_west, cell_south,
       row_number() OVER (cell ORDER BY frequency DESC, token DESC) AS rank,
       token, frequency, (sum(frequency) OVER cell)::BIGINT AS cell_total
FROM counts
WINDOW cell AS (PARTITION BY cell_west, cell_south)
QUALIFY rank <= 10
