-- The entries that dashboards see, with the number of their board and their place on it.
SELECT *,
       dense_rank() OVER (PARTITION BY topic, kind ORDER BY offset_no) AS board_no,
       row_number() OVER (PARTITION BY topic, kind, offset_no ORDER BY entry_no) AS place
FROM {{snapshot_entries}}
WHERE partition_no = 0
