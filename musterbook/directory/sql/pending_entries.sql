SELECT *
FROM {{valid_feed}}
WHERE changed >= (SELECT max(changed) FROM account_mirror)
   OR (SELECT max(changed) FROM account_mirror) IS NULL
