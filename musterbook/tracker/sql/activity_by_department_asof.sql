WITH moves AS (
    SELECT username, changed, arg_max(department, entry_rank) AS department
    FROM {{valid_feed}}
    WHERE department IS NOT NULL AND changed IS NOT NULL
    GROUP BY ALL
)
SELECT
    date_trunc('month', r.created)::DATE AS month,
    coalesce(moves.department, stored.department) AS department,
    count(*) AS records,
    count(DISTINCT author) AS authors
FROM (SELECT * FROM tracker_records WHERE created IS NOT NULL) r
ASOF LEFT JOIN moves ON moves.username = author AND r.created::DATE >= moves.changed
LEFT JOIN account_mirror stored ON stored.username = author
GROUP BY ALL
