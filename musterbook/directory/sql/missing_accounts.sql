SELECT username FROM {{live_accounts}}
EXCEPT
SELECT entry_key FROM directory_snapshot
