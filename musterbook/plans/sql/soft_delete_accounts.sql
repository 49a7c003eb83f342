WITH mirror AS (SELECT * FROM account_mirror)
SELECT username, is_deleted, deleted, is_active, changed, counter FROM {{mirror_with_deletions}}
