SELECT username, account.manager, list_min(path) AS cycle_id, depth + 1 AS cycle_size
FROM {{reporting_walks}} walk
JOIN account_mirror account USING (username)
WHERE walk.manager = username
