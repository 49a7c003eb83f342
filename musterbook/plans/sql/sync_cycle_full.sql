WITH accounts AS {{newest_listed_entries}}
SELECT * FROM {{synced_mirror}}
