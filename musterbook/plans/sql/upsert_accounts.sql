WITH mirror AS (SELECT * FROM account_mirror), accounts AS {{newest_pending_entries}}
SELECT * FROM {{merged_mirror}}
