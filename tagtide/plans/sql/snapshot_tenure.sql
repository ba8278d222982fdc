WITH entries AS (
    SELECT *,
           board_no - row_number() OVER (PARTITION BY topic, kind, token ORDER BY board_no) AS stay,
           board_no = max(board_no) OVER (PARTITION BY topic, kind) AS is_last
    FROM {{board_entries}}
)
SELECT topic, kind, token, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       count(*) AS boards, min(place) AS best_rank, bool_or(is_last) AS ongoing
FROM entries
GROUP BY topic, kind, token, stay
