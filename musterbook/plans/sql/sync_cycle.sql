WITH accounts AS {{newest_pending_entries}}
SELECT * FROM {{synced_mirror}}
