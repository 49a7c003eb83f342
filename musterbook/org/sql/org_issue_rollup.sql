SELECT
    ancestor AS username,
    count(*) FILTER (depth = 0) AS own_open,
    count(*) AS team_open,
    count(*) FILTER (duedate < TIMESTAMP '2024-03-30') AS team_overdue
FROM tracker_issues
JOIN {{reporting_walks}} walk ON walk.username = assignee
WHERE security IS NULL AND resolution IS NULL
GROUP BY ancestor
