WITH hourly AS (
    SELECT date_trunc('hour', ts) AS hour_start, token, count(*) AS frequency
    FROM {{post_hashtags}}
    WHERE ts IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT this.*, coalesce(sum(past.frequency), 0)::BIGINT AS baseline
    FROM hourly this
    LEFT JOIN hourly past
      ON past.token = this.token
     AND past.hour_start < this.hour_start
     AND past.hour_start >= this.hour_start - INTERVAL 24 HOURS
    GROUP BY ALL
)
SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY growth DESC, token DESC) AS rank,
       token, frequency, baseline, growth
FROM (SELECT *, 24 * frequency / (baseline + 24) AS growth FROM compared)
WHERE growth > 1
QUALIFY rank <= 10
