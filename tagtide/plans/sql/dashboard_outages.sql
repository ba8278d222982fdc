SELECT topic, kind,
       lag(sent_at) OVER (PARTITION BY topic, kind ORDER BY sent_at) AS stale_since,
       sent_at AS refreshed_at,
       (epoch_us(sent_at) - epoch_us(stale_since)) / 1000000 AS stale_seconds
FROM (SELECT DISTINCT topic, kind, sent_at FROM {{board_entries}})
QUALIFY stale_seconds > 60
