WITH boards AS (
    SELECT topic, kind, offset_no, sent_at, max(frequency) AS new_top
    FROM {{board_entries}}
    GROUP BY ALL
)
SELECT topic, kind, offset_no, sent_at, lag(offset_no) OVER chart AS previous_offset,
       lag(new_top) OVER chart AS previous_top, new_top
FROM boards
WINDOW chart AS (PARTITION BY topic, kind ORDER BY offset_no)
QUALIFY new_top < previous_top
