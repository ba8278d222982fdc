SELECT topic, kind, offset_no,
       list(token ORDER BY place) AS labels, list(frequency ORDER BY place) AS counts
FROM {{board_entries}}
GROUP BY topic, kind, offset_no
QUALIFY offset_no = max(offset_no) OVER (PARTITION BY topic, kind)
