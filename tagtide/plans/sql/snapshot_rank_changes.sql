WITH entries AS {{board_entries}},
moves AS (
    SELECT *
    FROM (SELECT topic, kind, board_no + 1 AS board_no, token, place AS old_rank FROM entries)
    FULL JOIN (SELECT topic, kind, board_no, token, place AS new_rank FROM entries)
    USING (topic, kind, board_no, token)
)
SELECT topic, kind, offset_no, token, old_rank, new_rank
FROM moves
JOIN (SELECT DISTINCT topic, kind, board_no, offset_no FROM entries) USING (topic, kind, board_no)
WHERE old_rank IS DISTINCT FROM new_rank
