SELECT
    walk.username,
    ancestor AS top,
    depth,
    path,
    CASE
        WHEN walk.manager IS NULL THEN 'root'
        WHEN above.username IS NULL THEN 'unknown'
        WHEN above.is_deleted IS NOT FALSE THEN 'not_live'
        ELSE 'loop'
    END AS ending
FROM {{reporting_walks}} walk
LEFT JOIN account_mirror above ON above.username = walk.manager
QUALIFY depth = max(depth) OVER (PARTITION BY walk.username)
