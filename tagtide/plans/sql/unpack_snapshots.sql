SELECT * FROM {{snapshot_entries}}
