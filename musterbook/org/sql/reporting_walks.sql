-- Each live account with itself at depth 0 and every member of its chain.
WITH RECURSIVE live AS (
    SELECT username, manager FROM account_mirror WHERE NOT is_deleted
), walk AS (
    SELECT username, username AS ancestor, manager, 0 AS depth, [username] AS path FROM live
    UNION ALL
    SELECT walk.username, live.username, live.manager, depth + 1, list_prepend(live.username, path)
    FROM walk
    JOIN live ON live.username = walk.manager
    WHERE NOT list_contains(path, live.username)
)
SELECT * FROM walk
